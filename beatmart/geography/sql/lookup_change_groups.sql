WITH RECURSIVE links(area, other) AS (
    SELECT 'old:' || old_code, 'new:' || new_code FROM lsoa_lookup
    UNION SELECT 'new:' || new_code, 'old:' || old_code FROM lsoa_lookup
),
reach(origin, area) AS (
    SELECT area, area FROM links WHERE area IS NOT NULL
    UNION
    SELECT origin, other FROM reach JOIN links USING (area) WHERE other IS NOT NULL
)
SELECT
    origin[:3] AS edition,
    origin[5:] AS area_code,
    min(area) AS group_key,
    count(*) FILTER (area LIKE 'old:%') AS old_areas,
    count(*) FILTER (area LIKE 'new:%') AS new_areas
FROM reach
GROUP BY origin
