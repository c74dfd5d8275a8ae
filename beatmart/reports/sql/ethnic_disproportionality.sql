-- uses: area_band_counts, force_area_counts
WITH rates AS (
    SELECT
        home_force AS force_name,
        broad_sde,
        sum(searches)::BIGINT AS searches,
        sum(population)::BIGINT AS population,
        CASE WHEN sum(population) > 0 THEN 1000 * sum(searches) / sum(population) END AS rate
    FROM area_band_counts
    JOIN (SELECT DISTINCT lsoa_code, home_force FROM force_area_counts) USING (lsoa_code)
    GROUP BY home_force, broad_sde
)
SELECT rates.*, rates.rate / nullif(white.rate, 0) AS ratio_to_white
FROM rates JOIN (FROM rates WHERE broad_sde = 'White') AS white USING (force_name)
