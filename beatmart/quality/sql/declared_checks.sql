WITH label_tables(model, label, id) AS (
    VALUES
        ('forces_dim', 'force_name', 'force_id'),
        ('ode_dim', 'ode', 'ode_id'),
        ('legislation_dim', 'legislation', 'leg_id'),
        ('outcome_dim', 'outcome', 'outcome_id'),
        ('search_object_dim', 'search_object', 'obj_id'),
        ('sde_dim_ss', 'sde', 'sde_id')
),
primary_keys(model, column_name) AS (
    SELECT model, label FROM label_tables
    UNION ALL VALUES ('sde_dim_demo', 'sde'), ('fact_imd', 'lsoa21cd'), ('fact_lsoa', 'lsoa_code')
)
SELECT *, unnest(['unique', 'not_null']) AS check_name, NULL AS parent FROM primary_keys
UNION ALL SELECT 'fact_stop_search', id, 'relationships', model FROM label_tables
UNION ALL VALUES
    ('fact_demographics', 'lsoa_code-sde_id', 'unique', NULL),
    ('fact_demographics', 'sde_id', 'relationships', 'sde_dim_demo'),
    ('fact_demographics', 'lsoa_code', 'relationships', 'fact_lsoa'),
    ('fact_stop_search', 'lsoa_code', 'relationships', 'fact_lsoa'),
    ('fact_imd', 'lsoa21cd', 'relationships', 'fact_lsoa')
