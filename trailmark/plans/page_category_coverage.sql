SELECT a.measurement_category, count(*) AS actions, min(a.created_at) AS first_seen, max(a.created_at) AS last_seen
FROM clean_actions a
WHERE NOT EXISTS (SELECT 1 FROM clean_page_map p WHERE p.measurement_category = a.measurement_category)
GROUP BY a.measurement_category
