-- uses: typed_searches, near_positions
WITH looks AS (
    SELECT search_number, force_name, search_date, lon, lat, near_lon, near_lat
    FROM typed_searches JOIN near_positions USING (lon, lat)
    WHERE search_date IS NOT NULL
),
earlier AS (SELECT lon AS near_lon, lat AS near_lat, search_date AS moment FROM typed_searches),
prompts AS (
    SELECT looks.*, moment >= search_date - INTERVAL 168 HOUR AS is_recent
    FROM looks ASOF LEFT JOIN earlier
        ON looks.near_lon = earlier.near_lon AND looks.near_lat = earlier.near_lat
        AND search_date > moment
)
SELECT
    force_name,
    strftime(search_date, '%Y-%m') AS search_month,
    count(DISTINCT search_number) AS searches,
    count(DISTINCT search_number) FILTER (is_recent) AS near_repeats,
    count(*) FILTER (is_recent AND lon = near_lon AND lat = near_lat) AS same_spot_repeats,
    near_repeats / searches AS repeat_share
FROM prompts
GROUP BY force_name, search_month
