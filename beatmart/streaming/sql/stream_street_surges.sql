-- uses: typed_searches
SELECT
    street_id,
    date_trunc('week', search_date)::DATE AS week_start,
    count(*) AS searches,
    coalesce(sum(count(*)) OVER earlier_weeks, 0) / 4 AS baseline
FROM typed_searches
WHERE street_id IS NOT NULL AND search_date IS NOT NULL
GROUP BY street_id, week_start
WINDOW earlier_weeks AS (
    PARTITION BY street_id ORDER BY week_start
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
)
QUALIFY searches >= 5 AND searches >= 3 * baseline
