-- uses: area_profile
WITH links AS (
    SELECT DISTINCT old_code, new_code FROM lsoa_lookup WHERE old_code IS NOT NULL
),
shares AS (
    SELECT old_code, searches, population, count(*) OVER (PARTITION BY lsoa_code) AS ways
    FROM area_profile LEFT JOIN links ON new_code = lsoa_code
),
totals AS (
    SELECT
        old_code,
        count(*) AS new_areas,
        sum(searches / ways) AS searches,
        sum(population / ways) AS population
    FROM shares
    GROUP BY old_code
)
SELECT *, CASE WHEN population > 0 THEN 1000 * searches / population END AS rate FROM totals
