, daily AS (
  SELECT date_trunc('day', created_at)::TIMESTAMP AS date, count(broker_id)::DOUBLE / count(*) AS conversion_rate
  FROM attributed WHERE is_last_action_by_session GROUP BY ALL
),
pts AS (
  SELECT *, date_diff('day', (SELECT min(date) FROM daily), date)::DOUBLE AS x FROM daily WHERE date IS NOT NULL
),
fit AS (
  SELECT min(date) AS first_day, max(date) AS last_day,
         CASE WHEN max(x) = min(x) THEN 0 ELSE regr_slope(conversion_rate, x) END AS slope,
         CASE WHEN max(x) = min(x) THEN avg(conversion_rate) ELSE regr_intercept(conversion_rate, x) END AS intercept
  FROM pts HAVING count(*) > 0
)
SELECT date, conversion_rate, 'Actual' AS source FROM daily
UNION ALL
SELECT last_day + to_days(k::INTEGER) AS date,
       intercept + slope * date_diff('day', first_day, last_day + to_days(k::INTEGER)) AS conversion_rate,
       'Regression (Future)' AS source
FROM fit, range(1, 61) t(k)
