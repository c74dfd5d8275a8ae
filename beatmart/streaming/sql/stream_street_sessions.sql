-- uses: typed_searches
WITH marked AS (
    SELECT *, search_date > lag(search_date) OVER street + INTERVAL 60 MINUTE AS starts
    FROM typed_searches
    WHERE force_name IS NOT NULL AND street_id IS NOT NULL AND search_date IS NOT NULL
    WINDOW street AS (PARTITION BY force_name, street_id ORDER BY search_date)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER street AS session_number
    FROM marked
    WINDOW street AS (PARTITION BY force_name, street_id ORDER BY search_date)
)
SELECT
    force_name,
    street_id,
    min(search_date) AS first_search,
    max(search_date) AS last_search,
    count(*) AS searches,
    count(*) FILTER (is_arrest) AS arrests
FROM numbered
GROUP BY force_name, street_id, session_number
