SELECT page_category, count(broker_id)::DOUBLE / count(*) AS conversion_rate
FROM attributed
WHERE is_last_action_by_session
  AND page_category IN ('Guide - fees', 'Comparison - platforms - detail', 'Review - fees - detail',
                        'Calculator - savings', 'Country hub - fees', 'Landing - general',
                        'News - crypto - detail', 'Glossary - bonds - detail')
GROUP BY ALL
