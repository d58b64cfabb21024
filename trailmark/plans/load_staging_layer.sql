, sources AS (
  SELECT * FROM (VALUES ('actions', 'drop/actions/'), ('signups', 'drop/signups/'),
                        ('page_categories', 'drop/page_categories/')) t(source, prefix)
)
SELECT s.source,
       (SELECT count(*) FROM feed_values v WHERE starts_with(v.file_name, s.prefix)) AS rows_loaded,
       (SELECT count(DISTINCT l.file_name) FROM feed_lines l WHERE starts_with(l.file_name, s.prefix)) AS files_loaded
FROM sources s
