-- uses: search_positions
WITH plausible AS (
    FROM search_positions WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
)
SELECT a.lon, a.lat, a.searches, b.lon AS near_lon, b.lat AS near_lat, b.searches AS near_searches
FROM plausible AS a
JOIN plausible AS b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
WHERE sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    <= sin(200 / 6371000 / 2) ** 2
