SELECT * FROM first_match
