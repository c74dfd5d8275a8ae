WITH labels(dimension, label) AS (
    SELECT 'forces_dim', force_name FROM searches_raw
    UNION SELECT 'ode_dim', officer_defined_ethnicity FROM searches_raw
    UNION SELECT 'legislation_dim', legislation FROM searches_raw
    UNION SELECT 'search_object_dim', object_of_search FROM searches_raw
    UNION SELECT 'outcome_dim', outcome FROM searches_raw WHERE trim(outcome, ' ') <> ''
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY label NULLS LAST) AS label_id
FROM labels
WHERE label IS NOT NULL OR dimension = 'forces_dim'
