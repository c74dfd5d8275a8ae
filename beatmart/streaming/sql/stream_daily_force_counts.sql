-- uses: typed_searches
WITH days AS (
    SELECT
        force_name,
        search_date::DATE AS day,
        count(*) AS n,
        count(*) FILTER (is_arrest) AS arrests
    FROM typed_searches
    GROUP BY ALL
),
calendar AS (
    SELECT force_name, unnest(range(min(day), max(day) + 7, INTERVAL 1 DAY))::DATE AS search_day
    FROM days
    GROUP BY force_name
)
SELECT
    force_name,
    search_day,
    sum(if(day = search_day, n, 0))::BIGINT AS day_searches,
    sum(n)::BIGINT AS week_searches,
    sum(arrests)::BIGINT AS week_arrests
FROM calendar JOIN days USING (force_name)
WHERE day BETWEEN search_day - 6 AND search_day
GROUP BY force_name, search_day
