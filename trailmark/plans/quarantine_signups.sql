SELECT raw_timestamp AS "timestamp", raw_country_residency AS country_residency, raw_ip_country AS ip_country,
       raw_important_score AS important_score, batched_at, reason
FROM sg_checked
WHERE reason IS NOT NULL
