SELECT date_trunc('week', created_at)::TIMESTAMP AS week, count(*) AS count
FROM attributed WHERE broker_id IS NOT NULL GROUP BY ALL ORDER BY week ASC NULLS LAST
