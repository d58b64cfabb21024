SELECT page_category, count(broker_id) AS conversion_count, count(*) AS total_count
FROM attributed WHERE is_last_action_by_session GROUP BY page_category
