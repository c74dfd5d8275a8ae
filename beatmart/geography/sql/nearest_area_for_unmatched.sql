-- uses: search_positions, containing_rows, ring_edges
WITH unmatched AS (
    FROM search_positions
    ANTI JOIN (FROM containing_rows WHERE lsoa_code IS NOT NULL) USING (lon, lat)
),
offsets AS (
    SELECT
        lon, lat, lsoa_code,
        (x1 - lon) * cos(radians(lat)) AS x,
        y1 - lat AS y,
        (x2 - x1) * cos(radians(lat)) AS dx,
        y2 - y1 AS dy,
        least(1, greatest(0, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM unmatched JOIN ring_edges ON lat BETWEEN least(y1, y2) - 0.005 AND greatest(y1, y2) + 0.005
    WHERE lsoa_code IS NOT NULL
),
closest AS (
    SELECT
        lon, lat, lsoa_code,
        111195 * min(sqrt((x + along * dx) ** 2 + (y + along * dy) ** 2)) AS metres,
        min(metres) OVER (PARTITION BY lon, lat) AS least_metres
    FROM offsets
    GROUP BY lon, lat, lsoa_code
    QUALIFY least_metres <= 500 AND metres <= least_metres + 0.001
)
SELECT
    lon, lat, searches,
    min(lsoa_code) AS lsoa_code,
    min(if(metres < 0.001, 0, metres)) AS distance_m
FROM unmatched LEFT JOIN closest USING (lon, lat)
GROUP BY lon, lat, searches
