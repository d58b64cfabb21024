, cutoff AS (
  SELECT make_timestamp((epoch_us(min(batched_at)) + epoch_us(max(batched_at))) // 2) AS c FROM site_actions
),
target AS (
  SELECT max(batched_at) AS m
  FROM (
    SELECT batched_at, row_number() OVER (
        PARTITION BY t_id
        ORDER BY t_created_at DESC NULLS LAST, batched_at DESC NULLS LAST,
                 country_name DESC NULLS LAST, measurement_category DESC NULLS LAST, ui_element DESC NULLS LAST,
                 is_mobile DESC NULLS LAST, session_id DESC NULLS LAST) AS rn
    FROM sa_typed WHERE batched_at <= (SELECT c FROM cutoff)
  ) t WHERE rn = 1
)
SELECT * FROM site_actions
WHERE batched_at > (SELECT coalesce(m, TIMESTAMP '1970-01-01 00:00:00') FROM target)
