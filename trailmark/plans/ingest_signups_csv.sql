SELECT * FROM ingested_signups
