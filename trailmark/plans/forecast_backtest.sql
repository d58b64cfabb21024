, views AS (
  SELECT date_trunc('day', created_at)::TIMESTAMP AS date, broker_id,
         unnest([{'f': 'overall', 'v': NULL, 'h': 60}, {'f': 'page_category', 'v': page_category, 'h': 21},
                 {'f': 'ui_element', 'v': ui_element, 'h': 21}]) AS view
  FROM attributed WHERE is_last_action_by_session AND created_at IS NOT NULL
),
series AS (
  SELECT view.f AS forecast, view.v AS value, view.h AS horizon, date, count(broker_id) / count(*) AS rate
  FROM views WHERE view.f = 'overall' OR view.v IS NOT NULL GROUP BY ALL
),
mondays AS (
  SELECT unnest(range(min(date_trunc('week', date))::TIMESTAMP, max(date) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS cutoff FROM series
),
fits AS (
  SELECT forecast, value, cutoff, avg(rate) AS average,
         CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(rate, date_diff('day', cutoff, date)) END AS slope,
         CASE WHEN count(*) = 1 THEN avg(rate) ELSE regr_intercept(rate, date_diff('day', cutoff, date)) END AS intercept
  FROM series JOIN mondays ON date < cutoff GROUP BY ALL
)
SELECT f.forecast, f.value, f.cutoff, count(*) AS days,
       avg(abs(rate - intercept - slope * date_diff('day', cutoff, date))) AS trend_error, avg(abs(rate - average)) AS average_error
FROM fits f JOIN series s ON s.forecast = f.forecast AND s.value IS NOT DISTINCT FROM f.value
     AND s.date >= cutoff AND s.date < cutoff + to_days(horizon::INTEGER)
GROUP BY ALL
