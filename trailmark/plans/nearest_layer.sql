, back_points AS (
  SELECT "timestamp" AS b_ts, max(id) AS b_id FROM clean_signups WHERE "timestamp" IS NOT NULL GROUP BY 1
),
fwd_points AS (
  SELECT "timestamp" AS f_ts, min(id) AS f_id FROM clean_signups WHERE "timestamp" IS NOT NULL GROUP BY 1
),
pick AS (
  SELECT a.id AS conversion_id, a.created_at, b.b_id, b.b_ts, f.f_id, f.f_ts
  FROM clean_actions a
  ASOF LEFT JOIN back_points b ON a.created_at >= b.b_ts
  ASOF LEFT JOIN fwd_points f ON a.created_at < f.f_ts
),
nearest AS (
  SELECT conversion_id, created_at,
         CASE WHEN b_id IS NULL THEN f_id WHEN f_id IS NULL THEN b_id
              WHEN epoch_us(created_at) - epoch_us(b_ts) <= epoch_us(f_ts) - epoch_us(created_at) THEN b_id ELSE f_id END AS broker_id,
         CASE WHEN b_id IS NULL THEN f_ts WHEN f_id IS NULL THEN b_ts
              WHEN epoch_us(created_at) - epoch_us(b_ts) <= epoch_us(f_ts) - epoch_us(created_at) THEN b_ts ELSE f_ts END AS broker_timestamp
  FROM pick
),
nearest_match AS (
  SELECT conversion_id, broker_id, broker_timestamp,
         coalesce(abs(epoch_us(broker_timestamp) - epoch_us(created_at)) / 1000000.0, 0)::DOUBLE AS conversion_seconds
  FROM nearest
),
nearest_sessions AS (
  SELECT a.id AS conversion_id,
    CASE WHEN a.session_id IS NOT NULL THEN row_number() OVER (PARTITION BY a.session_id ORDER BY a.created_at ASC NULLS LAST, a.id ASC) END AS session_action_counter,
    CASE WHEN a.session_id IS NOT NULL THEN count(*) OVER (PARTITION BY a.session_id) END AS last_action_by_session_count
  FROM clean_actions a
),
nearest_conv AS (
  SELECT a.session_id, count(DISTINCT n.broker_id) AS conversions_by_session
  FROM clean_actions a JOIN nearest_match n ON n.conversion_id = a.id
  WHERE a.session_id IS NOT NULL GROUP BY a.session_id
),
attributed_nearest AS (
  SELECT a.id AS conversion_id, a.session_id, ns.session_action_counter, ns.last_action_by_session_count,
    nc.conversions_by_session, a.country_name AS conversion_country, a.is_mobile, a.ui_element, a.created_at,
    a.measurement_category, pl.page_category, n.broker_id, n.broker_timestamp,
    s.country_residency AS broker_country_residency, s.ip_country AS broker_ip_country, s.important_score,
    CASE
      WHEN s.important_score IS NULL THEN '0 - No Score'
      WHEN s.important_score < 10 THEN '1 - Below 10'
      WHEN s.important_score < 25 THEN '2 - Below 25'
      WHEN s.important_score < 50 THEN '3 - Below 50'
      WHEN s.important_score < 75 THEN '4 - Below 75'
      WHEN s.important_score < 90 THEN '5 - Below 90'
      ELSE '6 - Above 90'
    END AS important_score_bucket,
    n.conversion_seconds, n.broker_id IS NOT NULL AS is_converted
  FROM clean_actions a
  JOIN nearest_match n ON n.conversion_id = a.id
  JOIN nearest_sessions ns ON ns.conversion_id = a.id
  LEFT JOIN nearest_conv nc ON nc.session_id = a.session_id
  LEFT JOIN page_lookup pl ON pl.measurement_category = a.measurement_category
  LEFT JOIN clean_signups s ON s.id = n.broker_id
),
nearest_cleaned AS (
  SELECT conversion_id, session_id, session_action_counter, last_action_by_session_count, conversions_by_session,
    conversion_country, is_mobile, ui_element, created_at, measurement_category, page_category,
    CASE WHEN keep THEN broker_id END AS broker_id,
    CASE WHEN keep THEN broker_timestamp END AS broker_timestamp,
    CASE WHEN keep THEN broker_country_residency END AS broker_country_residency,
    CASE WHEN keep THEN broker_ip_country END AS broker_ip_country,
    CASE WHEN keep THEN important_score END AS important_score,
    CASE WHEN keep THEN important_score_bucket END AS important_score_bucket,
    CASE WHEN keep THEN conversion_seconds END AS conversion_seconds,
    CASE WHEN keep THEN is_converted END AS is_converted,
    min_conversion_seconds
  FROM (
    SELECT *, coalesce(conversion_seconds = min_conversion_seconds, FALSE) AS keep
    FROM (
      SELECT *, CASE WHEN broker_id IS NOT NULL THEN min(conversion_seconds) OVER (PARTITION BY broker_id) END
                  AS min_conversion_seconds
      FROM attributed_nearest
    ) m
  ) k
)
