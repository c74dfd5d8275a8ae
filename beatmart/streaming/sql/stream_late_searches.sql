-- uses: typed_searches
WITH marked AS (
    SELECT
        *,
        max(search_date) OVER (
            PARTITION BY force_name ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS seen_until,
        search_date < seen_until - INTERVAL 31 DAY AS is_late
    FROM typed_searches
    WHERE force_name IS NOT NULL
)
SELECT
    force_name,
    loaded_at,
    count(*) AS searches,
    count(*) - count(search_date) AS undated,
    seen_until,
    count(*) FILTER (is_late) AS late_searches,
    min(search_date) FILTER (is_late) AS oldest_late
FROM marked
GROUP BY force_name, loaded_at, seen_until
