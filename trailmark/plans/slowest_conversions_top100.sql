SELECT conversion_id, broker_id, created_at, broker_timestamp, conversion_seconds, min_conversion_seconds
FROM nearest_cleaned
ORDER BY conversion_seconds DESC NULLS LAST, conversion_id ASC
LIMIT 100
