, won AS (SELECT DISTINCT broker_id FROM attributed WHERE broker_id IS NOT NULL)
SELECT date_trunc('day', s."timestamp")::TIMESTAMP AS date, s.country_residency,
       count(*) AS signups, count(w.broker_id) AS attributed, count(*) - count(w.broker_id) AS unattributed
FROM clean_signups s LEFT JOIN won w ON w.broker_id = s.id
GROUP BY ALL
