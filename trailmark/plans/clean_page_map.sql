SELECT * FROM clean_page_map
