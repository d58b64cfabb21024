SELECT conversion_id, broker_id, conversion_seconds, conversion_mapped_count, created_at, session_id
FROM attributed WHERE conversion_mapped_count > 1
