-- uses: ring_edges
WITH segments AS (
    SELECT lsoa_code, x1, y1, x2, y2 FROM ring_edges WHERE (x1, y1) < (x2, y2)
    UNION SELECT lsoa_code, x2, y2, x1, y1 FROM ring_edges WHERE (x1, y1) > (x2, y2)
)
SELECT
    a.lsoa_code,
    b.lsoa_code AS neighbour_code,
    count(*) AS shared_segments,
    2 * 6371000 * sum(asin(sqrt(
        sin(radians(y2 - y1) / 2) ** 2
        + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ** 2
    ))) AS border_m
FROM segments AS a JOIN segments AS b USING (x1, y1, x2, y2)
WHERE a.lsoa_code < b.lsoa_code
GROUP BY ALL
