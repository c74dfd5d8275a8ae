-- uses: labelled_facts, ethnic_bands
WITH grid AS (
    SELECT broad_sde, unnest(['under 10', '10-17', '18-24', '25-34', 'over 34']) AS age_range
    FROM (SELECT DISTINCT broad_sde FROM ethnic_bands)
),
searched AS (SELECT broad_sde, age_range, count(*) AS n FROM labelled_facts GROUP BY ALL),
resident AS (
    SELECT broad_sde, age_band AS age_range, sum(residents) AS n
    FROM census_raw JOIN census_groups USING (ethnic_group) JOIN ethnic_bands ON sde_id = sde_number
    WHERE lsoa21cd IN (SELECT lsoa21cd FROM lsoa_raw)
    GROUP BY ALL
),
cells AS (
    SELECT
        broad_sde,
        coalesce(searched.n, 0) AS searches,
        coalesce(resident.n, 0) AS population,
        sum(resident.n) OVER (PARTITION BY age_range) / nullif(sum(resident.n) OVER (), 0) AS weight
    FROM grid
    LEFT JOIN searched USING (broad_sde, age_range)
    LEFT JOIN resident USING (broad_sde, age_range)
)
SELECT
    broad_sde,
    sum(searches)::BIGINT AS searches,
    sum(population)::BIGINT AS population,
    CASE WHEN sum(population) > 0 THEN 1000 * sum(searches) / sum(population) END AS crude_rate,
    CASE WHEN min(population) > 0 THEN sum(weight * 1000 * searches / nullif(population, 0)) END
        AS standardised_rate
FROM cells
GROUP BY broad_sde
