-- uses: area_band_counts, area_profile
WITH areas AS (
    SELECT *, sum(searches) OVER area * population / sum(population) OVER area AS expected
    FROM area_band_counts
    WINDOW area AS (PARTITION BY lsoa_code)
    QUALIFY sum(population) OVER area > 0
)
SELECT
    imd_decile,
    broad_sde,
    sum(searches)::BIGINT AS searches,
    sum(population)::BIGINT AS population,
    CASE WHEN sum(population) > 0 THEN 1000 * sum(searches) / sum(population) END AS rate,
    sum(expected) AS expected,
    CASE WHEN sum(expected) > 0 THEN sum(searches) / sum(expected) END AS ratio
FROM areas JOIN (SELECT lsoa_code, imd_decile FROM area_profile) USING (lsoa_code)
GROUP BY imd_decile, broad_sde
