SELECT date_trunc('day', created_at)::TIMESTAMP AS date, is_mobile,
       count(broker_id) AS conversion_count, count(*) AS total_count,
       count(broker_id)::DOUBLE / count(*) AS conversion_rate
FROM attributed WHERE is_last_action_by_session GROUP BY ALL
