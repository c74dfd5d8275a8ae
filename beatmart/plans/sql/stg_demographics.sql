SELECT lsoa21cd AS lsoa_code, ethnic_group AS eg, coalesce(sum(residents), 0)::BIGINT AS pop_count
FROM census_raw
WHERE lsoa21cd IS NOT NULL AND ethnic_group IS NOT NULL
GROUP BY ALL
