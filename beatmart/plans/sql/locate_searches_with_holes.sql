-- uses: typed_searches, points_in_rings
WITH holders AS (
    SELECT lon, lat, lsoa_code
    FROM points_in_rings
    GROUP BY lon, lat, row_id, lsoa_code
    HAVING count(*) FILTER (inside) % 2 = 1 AND NOT bool_or(on_edge)
)
SELECT
    force_name, search_date, lon, lat,
    min(lsoa_code) AS lsoa_code,
    count(DISTINCT lsoa_code) AS area_count
FROM typed_searches LEFT JOIN holders USING (lon, lat)
GROUP BY search_number, force_name, search_date, lon, lat
