-- uses: ring_edges
WITH shifted AS (
    SELECT
        *,
        min(x1) OVER feature AS x0,
        (min(y1) OVER feature + max(y1) OVER feature) / 2 AS y0,
        (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS twice_area
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM ring_edges)
    WINDOW feature AS (PARTITION BY fid)
)
SELECT
    fid,
    lsoa_code,
    abs(sum(twice_area)) / 2 * 111.195 ** 2 * cos(radians(y0)) AS area_km2,
    111.195 * sum(sqrt(((x2 - x1) * cos(radians(y0))) ** 2 + (y2 - y1) ** 2)) AS perimeter_km,
    x0 + sum((x1 + x2 - 2 * x0) * twice_area) / nullif(3 * sum(twice_area), 0) AS centre_lon,
    y0 + sum((y1 + y2 - 2 * y0) * twice_area) / nullif(3 * sum(twice_area), 0) AS centre_lat
FROM shifted
GROUP BY fid, lsoa_code, x0, y0
