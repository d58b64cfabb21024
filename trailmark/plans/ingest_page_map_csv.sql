SELECT * FROM ingested_pages
