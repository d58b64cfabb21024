, events AS (
  SELECT 'site_actions' AS source, TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) AS event_at, batched_at
  FROM sa
  WHERE created_at IS NOT NULL
    AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  UNION ALL
  SELECT 'signups', make_timestamp(TRY_CAST(trim(ts) AS BIGINT) * 1000000), batched_at
  FROM sg
  WHERE regexp_full_match(trim(ts), '[+-]?[0-9]+')
)
SELECT source, date_diff('day', event_at::DATE, batched_at::DATE)::INTEGER AS lag_days, count(*) AS staged_rows
FROM events WHERE event_at IS NOT NULL GROUP BY ALL
