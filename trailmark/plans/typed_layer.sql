-- Typed layer and attributed table written naively (theta join, row_number),
-- for DuckDB over the staged tables site_actions, signups, page_categories.
-- Query files continue this WITH list with their own final SELECT.
WITH
sa AS (
  SELECT
    CASE WHEN id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id END AS id,
    CASE WHEN session_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE session_id END AS session_id,
    CASE WHEN country_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country_name END AS country_name,
    CASE WHEN is_mobile IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE is_mobile END AS is_mobile,
    CASE WHEN ui_element IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ui_element END AS ui_element,
    CASE WHEN created_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created_at END AS created_at,
    CASE WHEN measurement_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE measurement_category END AS measurement_category,
    batched_at,
    id AS raw_id, session_id AS raw_session_id, country_name AS raw_country_name, is_mobile AS raw_is_mobile,
    ui_element AS raw_ui_element, created_at AS raw_created_at, measurement_category AS raw_measurement_category
  FROM site_actions
),
sa_checked AS (
  SELECT *,
    CASE
      WHEN id IS NULL OR NOT (regexp_full_match(trim(id), '[+-]?[0-9]+') AND TRY_CAST(trim(id) AS BIGINT) IS NOT NULL) THEN 'id'
      WHEN session_id IS NOT NULL AND NOT (regexp_full_match(trim(session_id), '[+-]?[0-9]+') AND TRY_CAST(trim(session_id) AS BIGINT) IS NOT NULL) THEN 'session_id'
      WHEN is_mobile IS NOT NULL AND lower(trim(is_mobile)) NOT IN ('true', 'false', 't', 'f', '1', '0') THEN 'is_mobile'
      WHEN created_at IS NOT NULL AND NOT (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                                          AND TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN 'created_at'
    END AS reason
  FROM sa
),
sa_typed AS (
  SELECT
    TRY_CAST(trim(id) AS BIGINT) AS t_id,
    TRY_CAST(trim(session_id) AS BIGINT) AS t_session_id,
    upper(trim(country_name)) AS t_country_name,
    CASE WHEN lower(trim(is_mobile)) IN ('true', 't', '1') THEN TRUE
         WHEN lower(trim(is_mobile)) IN ('false', 'f', '0') THEN FALSE END AS t_is_mobile,
    TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) AS t_created_at,
    *
  FROM sa_checked
  WHERE reason IS NULL
),
clean_actions AS (
  SELECT t_id AS id, t_session_id AS session_id, t_country_name AS country_name, t_is_mobile AS is_mobile,
         ui_element, t_created_at AS created_at, measurement_category, batched_at
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY t_id
        ORDER BY t_created_at DESC NULLS LAST, batched_at DESC NULLS LAST,
                 country_name DESC NULLS LAST, measurement_category DESC NULLS LAST, ui_element DESC NULLS LAST,
                 is_mobile DESC NULLS LAST, session_id DESC NULLS LAST) AS rn
    FROM sa_typed
  ) t
  WHERE rn = 1
),
sg AS (
  SELECT
    CASE WHEN "timestamp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "timestamp" END AS ts,
    CASE WHEN country_residency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country_residency END AS country_residency,
    CASE WHEN ip_country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ip_country END AS ip_country,
    CASE WHEN important_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE important_score END AS important_score,
    batched_at,
    "timestamp" AS raw_timestamp, country_residency AS raw_country_residency, ip_country AS raw_ip_country,
    important_score AS raw_important_score
  FROM signups
),
sg_checked AS (
  SELECT *,
    CASE
      WHEN ts IS NOT NULL AND NOT (regexp_full_match(trim(ts), '[+-]?[0-9]+') AND TRY_CAST(trim(ts) AS BIGINT) IS NOT NULL) THEN 'timestamp'
      WHEN important_score IS NOT NULL AND important_score <> '#REF!'
           AND NOT (regexp_full_match(trim(important_score), '[+-]?[0-9]+') AND TRY_CAST(trim(important_score) AS BIGINT) IS NOT NULL) THEN 'important_score'
    END AS reason
  FROM sg
),
clean_signups AS (
  SELECT id, "timestamp", country_residency, ip_country, important_score, batched_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batched_at DESC NULLS LAST,
                                 important_score DESC NULLS LAST, country_residency DESC NULLS LAST) AS rn
    FROM (
      SELECT
        coalesce(ts, '') || '/' || coalesce(ip_country, '') AS id,
        make_timestamp(TRY_CAST(trim(ts) AS BIGINT) * 1000000) AS "timestamp",
        upper(trim(country_residency)) AS country_residency,
        upper(trim(ip_country)) AS ip_country,
        CASE WHEN important_score = '#REF!' THEN 0 ELSE TRY_CAST(trim(important_score) AS BIGINT) END AS important_score,
        batched_at AS batched_at
      FROM sg_checked
      WHERE reason IS NULL
    ) t
  ) u
  WHERE rn = 1
),
clean_page_map AS (
  SELECT page_category, measurement_category, batched_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY page_category ORDER BY batched_at DESC NULLS LAST,
                                 measurement_category DESC NULLS LAST) AS rn
    FROM (
      SELECT
        CASE WHEN page_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE page_category END AS page_category,
        CASE WHEN measurement_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE measurement_category END AS measurement_category,
        batched_at
      FROM page_categories
    ) p
    WHERE page_category IS NOT NULL
  ) q
  WHERE rn = 1
),
page_lookup AS (
  SELECT measurement_category, min(page_category) AS page_category
  FROM clean_page_map WHERE measurement_category IS NOT NULL GROUP BY measurement_category
),
candidates AS (
  SELECT a.id AS conversion_id, s.id AS broker_id, s."timestamp" AS broker_timestamp,
         epoch_us(s."timestamp") // 1000000 - epoch_us(a.created_at) // 1000000 AS conversion_seconds
  FROM clean_actions a
  JOIN clean_signups s
    ON a.country_name IS NOT NULL
   AND (s.country_residency = a.country_name OR s.ip_country = a.country_name)
   AND s."timestamp" > a.created_at
   AND epoch_us(s."timestamp") // 60000000 - epoch_us(a.created_at) // 60000000 <= 120
),
first_match AS (
  SELECT a.id AS conversion_id, c.broker_id, c.broker_timestamp, coalesce(c.conversion_seconds, 0) AS conversion_seconds
  FROM clean_actions a
  LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY conversion_seconds, broker_id) AS rn
    FROM candidates
  ) c ON c.conversion_id = a.id AND c.rn = 1
),
first_min AS (
  SELECT *, min(conversion_seconds) OVER (PARTITION BY broker_id) AS min_seconds FROM first_match
),
winner_base AS (
  SELECT conversion_id,
    CASE WHEN broker_id IS NOT NULL AND conversion_seconds = min_seconds THEN broker_id END AS broker_id,
    CASE WHEN broker_id IS NULL THEN 0 WHEN conversion_seconds = min_seconds THEN conversion_seconds END AS conversion_seconds,
    CASE WHEN broker_id IS NULL THEN FALSE WHEN conversion_seconds = min_seconds THEN TRUE END AS is_converted
  FROM first_min
),
winner AS (
  SELECT *,
    CASE WHEN broker_id IS NOT NULL THEN count(*) OVER (PARTITION BY broker_id) ELSE 0 END AS conversion_mapped_count
  FROM winner_base
),
session_conversions AS (
  SELECT a.session_id, count(DISTINCT w.broker_id) AS conversions_by_session
  FROM clean_actions a JOIN winner w ON w.conversion_id = a.id
  GROUP BY a.session_id
),
session_counters AS (
  SELECT a.id AS conversion_id, a.session_id,
    row_number() OVER (PARTITION BY a.session_id ORDER BY a.created_at ASC NULLS LAST, a.id ASC) AS session_action_counter,
    count(*) OVER (PARTITION BY a.session_id) AS last_action_by_session_count,
    sc.conversions_by_session
  FROM clean_actions a
  JOIN session_conversions sc ON sc.session_id IS NOT DISTINCT FROM a.session_id
),
attributed AS (
  SELECT
    a.id AS conversion_id,
    a.session_id,
    sc.session_action_counter,
    sc.last_action_by_session_count,
    sc.session_action_counter = sc.last_action_by_session_count AS is_last_action_by_session,
    sc.conversions_by_session,
    a.country_name AS conversion_country,
    a.is_mobile,
    a.ui_element,
    a.created_at,
    a.measurement_category,
    pl.page_category,
    w.broker_id,
    w.conversion_mapped_count,
    w.conversion_mapped_count > 1 AS is_several_conversion,
    s."timestamp" AS broker_timestamp,
    s.country_residency AS broker_country_residency,
    s.ip_country AS broker_ip_country,
    s.important_score,
    CASE
      WHEN s.important_score IS NULL THEN '0 - No Score'
      WHEN s.important_score < 10 THEN '1 - Below 10'
      WHEN s.important_score < 25 THEN '2 - Below 25'
      WHEN s.important_score < 50 THEN '3 - Below 50'
      WHEN s.important_score < 75 THEN '4 - Below 75'
      WHEN s.important_score < 90 THEN '5 - Below 90'
      ELSE '6 - Above 90'
    END AS important_score_bucket,
    w.conversion_seconds,
    w.is_converted
  FROM clean_actions a
  JOIN winner w ON w.conversion_id = a.id
  JOIN session_counters sc ON sc.conversion_id = a.id
  LEFT JOIN page_lookup pl ON pl.measurement_category = a.measurement_category
  LEFT JOIN clean_signups s ON s.id = w.broker_id
)
