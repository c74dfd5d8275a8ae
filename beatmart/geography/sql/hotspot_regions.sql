-- uses: area_counts, area_neighbours
WITH RECURSIVE hot AS (
    SELECT lsoa_code, searches
    FROM area_counts
    QUALIFY searches > 0 AND 5 * (rank() OVER (ORDER BY searches DESC) - 1) < count(*) OVER ()
),
reach(origin, lsoa_code) AS (
    SELECT lsoa_code, lsoa_code FROM hot
    UNION
    SELECT origin, neighbour_code
    FROM reach JOIN area_neighbours USING (lsoa_code)
    WHERE neighbour_code IN (SELECT lsoa_code FROM hot)
)
SELECT
    lsoa_code, searches, region_code,
    count(*) OVER region AS region_areas,
    (sum(searches) OVER region)::BIGINT AS region_searches
FROM hot
JOIN (SELECT lsoa_code, min(origin) AS region_code FROM reach GROUP BY ALL) USING (lsoa_code)
WINDOW region AS (PARTITION BY region_code)
