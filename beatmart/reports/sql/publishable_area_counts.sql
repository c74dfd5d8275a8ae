-- uses: labelled_facts
WITH counted AS (
    SELECT lsoa_code, broad_sde, 1 AS n FROM labelled_facts
    UNION ALL
    SELECT lsoa21cd, unnest(['White', 'Other', 'Mixed', 'Black', 'Asian', NULL]), 0
    FROM lsoa_raw
    WHERE lsoa21cd IS NOT NULL
),
cells AS (SELECT lsoa_code, broad_sde, sum(n)::BIGINT AS n FROM counted GROUP BY ALL),
areas AS (
    SELECT
        lsoa_code,
        sum(n)::BIGINT AS total,
        count(*) FILTER (n < 5) AS hidden,
        sum(n) FILTER (n < 5) AS remainder
    FROM cells
    GROUP BY lsoa_code
)
SELECT
    lsoa_code,
    broad_sde,
    CASE WHEN n >= 5 THEN n END AS searches,
    n < 5 AS suppressed,
    CASE WHEN hidden = 0 OR remainder BETWEEN 4 AND 4 * (hidden - 1) THEN total END AS area_searches
FROM cells JOIN areas USING (lsoa_code)
