SELECT date_trunc('week', created_at)::TIMESTAMP AS week, measurement_category, count(*) AS count
FROM attributed WHERE broker_id IS NOT NULL GROUP BY ALL
