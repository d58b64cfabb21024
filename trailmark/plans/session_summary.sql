SELECT session_id, count(*) AS actions, min(created_at) AS first_action_at, max(created_at) AS last_action_at,
       count(DISTINCT conversion_country) AS countries, count(DISTINCT broker_id) AS conversions,
       count(DISTINCT broker_id) > 0 AS converted
FROM attributed GROUP BY session_id
