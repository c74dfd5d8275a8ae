-- uses: near_positions
WITH RECURSIVE pairs AS (
    SELECT [lon, lat] AS point, [near_lon, near_lat] AS near, searches, near_searches
    FROM near_positions
),
cores AS (SELECT point FROM pairs GROUP BY point HAVING sum(near_searches) >= 100),
reach(point, name) AS (
    SELECT point, point FROM cores
    UNION
    SELECT near, name
    FROM reach JOIN pairs USING (point)
    WHERE name < near AND near IN (FROM cores)
),
names AS (SELECT point AS near, min(name) AS name FROM reach GROUP BY point)
SELECT
    point[1] AS lon,
    point[2] AS lat,
    searches,
    CASE WHEN sum(near_searches) >= 100 THEN 'core' WHEN count(name) > 0 THEN 'border' ELSE 'noise'
        END AS point_role,
    min(name)[1] AS cluster_lon,
    min(name)[2] AS cluster_lat
FROM pairs LEFT JOIN names USING (near)
GROUP BY point, searches
