SELECT important_score_bucket, count(*) AS actions FROM attributed GROUP BY ALL
