-- uses: typed_searches
WITH paused AS (
    SELECT
        *,
        search_date::DATE AS day,
        day - lag(day) OVER (PARTITION BY force_name, operation_name ORDER BY day) AS pause
    FROM typed_searches
    WHERE force_name IS NOT NULL AND search_date IS NOT NULL AND trim(operation_name, ' ') <> ''
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 7) OVER (PARTITION BY force_name, operation_name ORDER BY day)
            AS episode
    FROM paused
)
SELECT
    force_name,
    operation_name,
    min(day) AS first_day,
    max(day) AS last_day,
    count(DISTINCT day) AS active_days,
    count(*) AS searches,
    count(*) FILTER (is_arrest) AS arrests,
    count(DISTINCT street_id) AS streets
FROM numbered
GROUP BY force_name, operation_name, episode
