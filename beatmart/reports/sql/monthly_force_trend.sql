-- uses: typed_searches
WITH counts AS (
    SELECT force_name, date_trunc('month', search_date) AS month, count(*) AS n
    FROM typed_searches
    WHERE force_name IS NOT NULL AND search_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT force_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM counts
    GROUP BY force_name
)
SELECT
    force_name,
    strftime(month, '%Y-%m') AS search_month,
    coalesce(n, 0) AS searches,
    lag(searches) OVER months AS previous_month,
    lag(searches, 12) OVER months AS previous_year,
    searches / nullif(previous_year, 0) AS year_ratio,
    (sum(searches) OVER (months ROWS 11 PRECEDING))::BIGINT AS rolling_year
FROM calendar LEFT JOIN counts USING (force_name, month)
WINDOW months AS (PARTITION BY force_name ORDER BY month)
