SELECT 'conversion_count_by_country' AS dataset, count(*) AS row_count
FROM (SELECT DISTINCT conversion_country FROM attributed WHERE broker_id IS NOT NULL)
UNION ALL
SELECT 'rate_by_selected_page_categories', count(DISTINCT page_category) FROM attributed
WHERE is_last_action_by_session AND page_category IN ('Guide - fees', 'Comparison - platforms - detail',
  'Review - fees - detail', 'Calculator - savings', 'Country hub - fees', 'Landing - general',
  'News - crypto - detail', 'Glossary - bonds - detail')
UNION ALL
SELECT 'rate_by_country', count(*) FROM (SELECT DISTINCT conversion_country FROM attributed WHERE is_last_action_by_session)
UNION ALL
SELECT 'forecast_rate_by_page_category', count(*) + 21 * count(DISTINCT page_category) FILTER (WHERE date IS NOT NULL AND page_category IS NOT NULL)
FROM (SELECT DISTINCT page_category, date_trunc('day', created_at) AS date FROM attributed WHERE is_last_action_by_session)
UNION ALL
SELECT 'forecast_rate_by_ui_element', count(*) + 21 * count(DISTINCT ui_element) FILTER (WHERE date IS NOT NULL AND ui_element IS NOT NULL)
FROM (SELECT DISTINCT ui_element, date_trunc('day', created_at) AS date FROM attributed WHERE is_last_action_by_session)
UNION ALL
SELECT 'forecast_overall_rate', count(*) + CASE WHEN count(date) > 0 THEN 60 ELSE 0 END
FROM (SELECT DISTINCT date_trunc('day', created_at) AS date FROM attributed WHERE is_last_action_by_session)
UNION ALL
SELECT 'chi_square_page_category', count(*) FROM (SELECT DISTINCT page_category FROM attributed WHERE is_last_action_by_session)
UNION ALL
SELECT 'weekly_conversions', count(*) FROM (SELECT DISTINCT date_trunc('week', created_at) FROM attributed WHERE broker_id IS NOT NULL)
UNION ALL
SELECT 'weekly_conversions_by_ui_element', count(*)
FROM (SELECT DISTINCT date_trunc('week', created_at), ui_element FROM attributed WHERE broker_id IS NOT NULL)
UNION ALL
SELECT 'weekly_conversions_by_measurement_category', count(*)
FROM (SELECT DISTINCT date_trunc('week', created_at), measurement_category FROM attributed WHERE broker_id IS NOT NULL)
UNION ALL
SELECT 'high_value_by_country_bucket', count(*)
FROM (SELECT DISTINCT conversion_country, important_score_bucket FROM attributed WHERE broker_id IS NOT NULL AND important_score > 50)
