-- uses: stg_demographics
SELECT lsoa_code, sde_number AS sde_id, pop_count
FROM stg_demographics LEFT JOIN census_groups ON eg = ethnic_group
