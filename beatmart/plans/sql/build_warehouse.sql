-- uses: stg_demographics, label_dims, ethnicities, labelled_facts
SELECT model, CASE WHEN model LIKE 'stg%' THEN 'view' ELSE 'table' END AS materialized, row_count
FROM (
    SELECT 'stg_stop_search' AS model, count(*) AS row_count FROM searches_raw
    UNION ALL SELECT unnest(['stg_lsoa', 'fact_lsoa']), count(*) FROM lsoa_raw
    UNION ALL SELECT unnest(['stg_imd', 'fact_imd']), count(*) FROM imd_raw
    UNION ALL SELECT unnest(['stg_demographics', 'fact_demographics']), count(*)
        FROM stg_demographics
    UNION ALL SELECT unnest(['sde_dim_ss', 'sde_dim_demo']), count(*) FROM ethnicities
    UNION ALL SELECT 'fact_stop_search', count(*) FROM labelled_facts
    UNION ALL
    SELECT name, (SELECT count(*) FROM label_dims WHERE dimension = name)
    FROM unnest(['forces_dim', 'ode_dim', 'legislation_dim', 'outcome_dim', 'search_object_dim'])
        AS dimensions(name)
)
