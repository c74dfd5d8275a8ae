-- uses: area_counts, area_neighbours
WITH valued AS (
    SELECT
        lsoa_code,
        searches,
        ln(1 + searches) AS value,
        count(*) OVER () AS n,
        avg(value) OVER () AS mean,
        if(count(DISTINCT searches) OVER () > 1, stddev_pop(value) OVER (), NULL) AS deviation
    FROM area_counts
),
around AS (
    SELECT pairs.lsoa_code, count(*) AS k, sum(value) AS total
    FROM (FROM area_neighbours UNION ALL SELECT lsoa_code, lsoa_code FROM valued) AS pairs
    JOIN valued ON valued.lsoa_code = neighbour_code
    GROUP BY ALL
)
SELECT
    lsoa_code,
    searches,
    k - 1 AS neighbours,
    CASE WHEN k < n THEN (total - k * mean) / deviation / sqrt(k * (n - k) / (n - 1)) END
        AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'neither' END
        AS verdict
FROM valued JOIN around USING (lsoa_code)
