WITH labels AS (
    SELECT 'forces_dim' AS dimension, force_name AS label FROM searches_raw
    UNION ALL SELECT 'ode_dim', officer_defined_ethnicity FROM searches_raw
    UNION ALL SELECT 'legislation_dim', legislation FROM searches_raw
    UNION ALL SELECT 'outcome_dim', outcome FROM searches_raw WHERE trim(outcome, ' ') <> ''
    UNION ALL SELECT 'search_object_dim', object_of_search FROM searches_raw
    UNION ALL SELECT 'sde_dim_ss', self_defined_ethnicity FROM searches_raw
)
SELECT
    dimension,
    label,
    count(*) AS searches,
    first(label) OVER (
        PARTITION BY dimension, lower(trim(regexp_replace(label, '\s+', ' ', 'g'), ' '))
        ORDER BY searches DESC, label
    ) AS usual_label
FROM labels
GROUP BY dimension, label
QUALIFY label <> usual_label
