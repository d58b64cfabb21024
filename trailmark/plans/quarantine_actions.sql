SELECT raw_id AS id, raw_session_id AS session_id, raw_country_name AS country_name, raw_is_mobile AS is_mobile,
       raw_ui_element AS ui_element, raw_created_at AS created_at, raw_measurement_category AS measurement_category,
       batched_at, reason
FROM sa_checked
WHERE reason IS NOT NULL
