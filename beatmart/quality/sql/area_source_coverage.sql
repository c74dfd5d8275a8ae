WITH mentions(source, lsoa_code, name, rank) AS (
    SELECT 'boundary', lsoa21cd, lsoa21nm, NULL FROM lsoa_raw
    UNION ALL SELECT 'census', lsoa21cd, NULL, NULL FROM census_raw
    UNION ALL SELECT 'imd', lsoa_code_2021, lsoa_name_2021, imd_rank FROM imd_raw
    UNION ALL SELECT 'lookup', new_code, NULL, NULL FROM lsoa_lookup
)
SELECT
    lsoa_code,
    count(*) FILTER (source = 'boundary') AS boundary_rows,
    count(*) FILTER (source = 'census') AS census_rows,
    count(*) FILTER (source = 'imd') AS imd_rows,
    count(*) FILTER (source = 'lookup') AS lookup_rows,
    count(DISTINCT source) = 4 AS in_all,
    count(DISTINCT name) AS name_count,
    count(DISTINCT rank) AS rank_count
FROM mentions
WHERE lsoa_code IS NOT NULL
GROUP BY lsoa_code
