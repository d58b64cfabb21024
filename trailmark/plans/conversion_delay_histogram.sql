, h AS (
  SELECT floor(conversion_seconds / 60)::BIGINT AS minute, count(*) AS conversions
  FROM attributed WHERE broker_id IS NOT NULL GROUP BY ALL
)
SELECT minute, conversions,
       (SELECT sum(h2.conversions) FROM h h2 WHERE h2.minute <= h.minute)::DOUBLE / (SELECT sum(conversions) FROM h)
         AS cumulative_share
FROM h
