-- uses: declared_checks, label_dims, sde_dims, fact_stop_search, fact_demographics
WITH members AS (
    SELECT * FROM label_dims UNION ALL SELECT dimension, sde, sde_id FROM sde_dims
),
parents(parent, value) AS (
    SELECT dimension, label_id::VARCHAR FROM members
    UNION SELECT 'fact_lsoa', lsoa21cd FROM lsoa_raw
),
cells(model, column_name, value) AS (
    SELECT model, column_name, label
    FROM members JOIN declared_checks ON model = dimension AND check_name = 'unique'
    UNION ALL SELECT 'fact_lsoa', 'lsoa_code', lsoa21cd FROM lsoa_raw
    UNION ALL SELECT 'fact_imd', 'lsoa21cd', lsoa_code_2021 FROM imd_raw
    UNION ALL
    SELECT
        'fact_demographics',
        unnest(['lsoa_code', 'sde_id', 'lsoa_code-sde_id']),
        unnest([lsoa_code, sde_id::VARCHAR, lsoa_code || '-' || sde_id])
    FROM fact_demographics
    UNION ALL
    SELECT 'fact_stop_search', *
    FROM (UNPIVOT (SELECT COLUMNS('_id|lsoa_code')::VARCHAR FROM fact_stop_search) ON COLUMNS(*))
)
SELECT model, column_name, check_name, value AS bad_value, count(*) AS row_count
FROM cells
JOIN declared_checks USING (model, column_name)
ANTI JOIN parents USING (parent, value)
GROUP BY model, column_name, check_name, value
HAVING (value IS NULL) = (check_name = 'not_null') AND (check_name <> 'unique' OR count(*) > 1)
