SELECT conversion_country, count(*) AS count
FROM attributed WHERE broker_id IS NOT NULL AND important_score > 50
GROUP BY ALL ORDER BY conversion_country ASC NULLS LAST
