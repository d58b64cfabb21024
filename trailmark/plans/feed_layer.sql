-- Delivered CSV lines split into fields with a regular expression: a field is
-- either '"' quoted (inner quotes doubled) or runs to the next separator.
WITH
feed AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM feed_lines
),
feed_rows AS (
  SELECT file_name, line_no,
    CASE
      WHEN starts_with(file_name, 'drop/signups/') THEN regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)
      ELSE regexp_extract_all(body, '(?:^|;)("(?:[^"]|"")*"|[^;]*)', 1)
    END AS raw_fields
  FROM feed WHERE line_no > 1 AND body <> ''
),
feed_fields AS (
  SELECT file_name, line_no,
    list_transform(raw_fields, lambda f: CASE
      WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:len(f) - 1], '""', '"')
      ELSE f END) AS fields
  FROM feed_rows
),
feed_values AS (
  SELECT file_name, line_no,
    list_transform(fields, lambda f: CASE WHEN f IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
      '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE f END) AS v
  FROM feed_fields
),
ingested_actions AS (
  SELECT file_name, line_no, v[1] AS id, v[2] AS session_id, v[3] AS country_name, v[4] AS is_mobile,
         v[5] AS ui_element, v[6] AS created_at, v[7] AS measurement_category
  FROM feed_values WHERE starts_with(file_name, 'drop/actions/')
),
ingested_signups AS (
  SELECT file_name, line_no, v[1] AS "timestamp", v[2] AS country_residency, v[3] AS ip_country,
         v[4] AS important_score
  FROM feed_values WHERE starts_with(file_name, 'drop/signups/')
),
ingested_pages AS (
  SELECT file_name, line_no, v[1] AS page_category, v[2] AS measurement_category
  FROM feed_values WHERE starts_with(file_name, 'drop/page_categories/')
)
