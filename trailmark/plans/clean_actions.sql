SELECT * FROM clean_actions
