SELECT * FROM nearest_match
