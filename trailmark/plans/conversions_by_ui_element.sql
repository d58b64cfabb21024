SELECT ui_element, count(broker_id) AS conversion_count, count(*) AS total_count,
       count(broker_id)::DOUBLE / count(*) AS conversion_rate
FROM attributed WHERE is_last_action_by_session GROUP BY ui_element
ORDER BY conversion_rate DESC
