, won AS (
  SELECT CASE
           WHEN conversion_country = broker_country_residency AND conversion_country = broker_ip_country THEN 'both'
           WHEN conversion_country = broker_country_residency THEN 'residency'
           WHEN conversion_country = broker_ip_country THEN 'ip'
         END AS basis
  FROM attributed WHERE broker_id IS NOT NULL
)
SELECT basis, count(*) AS conversions, count(*)::DOUBLE / (SELECT count(*) FROM won) AS share
FROM won GROUP BY basis
