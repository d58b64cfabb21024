SELECT conversion_country, count(*) AS count FROM attributed WHERE broker_id IS NOT NULL GROUP BY ALL
