-- uses: labelled_facts
WITH hot AS (
    SELECT lsoa_code, date_trunc('quarter', search_date) AS start, count(*) AS searches
    FROM labelled_facts
    WHERE search_date IS NOT NULL
    GROUP BY lsoa_code, start
    QUALIFY 10 * (rank() OVER (PARTITION BY start ORDER BY searches DESC) - 1)
        < count(*) OVER (PARTITION BY start)
),
runs AS (
    SELECT
        *,
        year(start) || '-Q' || quarter(start) AS label,
        year(start) * 4 + quarter(start) - rank() OVER (PARTITION BY lsoa_code ORDER BY start)
            AS run
    FROM hot
)
SELECT
    lsoa_code,
    count(*) AS hot_quarters,
    sum(searches)::BIGINT AS hot_searches,
    min(label) AS first_quarter,
    max(label) AS last_quarter,
    list_max(map_values(histogram(run)))::BIGINT AS longest_run
FROM runs
GROUP BY lsoa_code
