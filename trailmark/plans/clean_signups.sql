SELECT * FROM clean_signups
