, counts AS (
  SELECT conversion_country, count(broker_id) AS conversion_count, count(*) AS total_count
  FROM attributed WHERE is_last_action_by_session GROUP BY conversion_country
),
cells AS (
  SELECT *, conversion_count::DOUBLE AS a, (SELECT sum(conversion_count) FROM counts) - conversion_count AS b,
         total_count::DOUBLE AS c, (SELECT sum(total_count) FROM counts) - total_count AS d
  FROM counts
),
margins AS (
  SELECT *, a + b + c + d AS n, a + b AS r1, c + d AS r2, a + c AS c1, b + d AS c2 FROM cells
),
chi AS (
  SELECT *, CASE WHEN r1 = 0 OR r2 = 0 OR c1 = 0 OR c2 = 0 THEN NULL
                 ELSE power(greatest(abs(a * d - b * c) / n - 0.5, 0), 2)
                      * (n / (r1 * c1) + n / (r1 * c2) + n / (r2 * c1) + n / (r2 * c2)) END AS chi2
  FROM margins
)
SELECT conversion_country, conversion_count, total_count, chi2, chi2 > 3.841458820694124 AS is_significant FROM chi
