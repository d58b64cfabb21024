SELECT * FROM ingested_actions
