-- uses: label_dims, ethnicities, answer_cells
WITH stored AS (
    SELECT * FROM label_dims UNION ALL SELECT 'sde_dim_ss', sde, sde_id FROM ethnicities
),
incoming AS (
    SELECT dimension, value AS label
    FROM answer_cells
    JOIN (
        VALUES
            ('officer_defined_ethnicity', 'ode_dim'),
            ('self_defined_ethnicity', 'sde_dim_ss'),
            ('legislation', 'legislation_dim'),
            ('outcome', 'outcome_dim'),
            ('object_of_search', 'search_object_dim')
    ) AS fields(field, dimension) ON field = lower(key)
    WHERE value IS NOT NULL AND (field <> 'outcome' OR trim(value, ' ') <> '')
    UNION SELECT 'forces_dim', force_name FROM answer_cells
),
members AS (
    SELECT dimension, label, label_id AS stable_id, false AS is_new FROM stored
    UNION ALL
    SELECT
        dimension,
        label,
        (SELECT count(*) FROM stored WHERE stored.dimension = unseen.dimension)
            + row_number() OVER (PARTITION BY dimension ORDER BY label),
        true
    FROM (SELECT * FROM incoming EXCEPT SELECT dimension, label FROM stored) AS unseen
)
SELECT
    *,
    CASE
        WHEN dimension = 'sde_dim_ss'
            THEN row_number() OVER (PARTITION BY dimension ORDER BY label DESC)
        ELSE row_number() OVER (PARTITION BY dimension ORDER BY label NULLS LAST)
    END AS rebuilt_id,
    NOT is_new AND rebuilt_id <> stable_id AS shifted
FROM members
