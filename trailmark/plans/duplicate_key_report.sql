, keys AS (
  SELECT 'site_actions' AS table_name, TRY_CAST(trim(id) AS BIGINT)::VARCHAR AS key_value, batched_at,
         row(session_id, country_name, is_mobile, ui_element, created_at, measurement_category) AS version
  FROM sa_checked WHERE reason IS NULL
  UNION ALL
  SELECT 'signups', coalesce(ts, '') || '/' || coalesce(ip_country, ''), batched_at,
         row(country_residency, important_score, NULL, NULL, NULL, NULL)
  FROM sg_checked WHERE reason IS NULL
  UNION ALL
  SELECT 'page_categories', pc, batched_at, row(mc, NULL, NULL, NULL, NULL, NULL)
  FROM (
    SELECT CASE WHEN page_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE page_category END AS pc,
           CASE WHEN measurement_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE measurement_category END AS mc,
           batched_at
    FROM page_categories
  ) p WHERE pc IS NOT NULL
)
SELECT table_name, key_value, count(*) AS staged_rows, count(DISTINCT batched_at) AS loads,
       count(DISTINCT version) AS versions
FROM keys GROUP BY table_name, key_value HAVING count(*) > 1
