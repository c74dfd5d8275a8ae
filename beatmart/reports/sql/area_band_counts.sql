-- uses: area_counts, labelled_facts, fact_demographics, ethnic_bands
WITH searched AS (SELECT lsoa_code, broad_sde, count(*) AS n FROM labelled_facts GROUP BY ALL),
resident AS (
    SELECT lsoa_code, broad_sde, sum(pop_count) AS n
    FROM fact_demographics JOIN ethnic_bands USING (sde_id)
    GROUP BY ALL
)
SELECT
    lsoa_code, broad_sde, coalesce(searched.n, 0) AS searches, coalesce(resident.n, 0) AS population
FROM (
    SELECT lsoa_code, unnest((SELECT list(DISTINCT broad_sde) FROM ethnic_bands)) AS broad_sde
    FROM area_counts
)
LEFT JOIN searched USING (lsoa_code, broad_sde)
LEFT JOIN resident USING (lsoa_code, broad_sde)
