-- uses: raw_unit_sizes
WITH forces AS (
    SELECT force_name, median(raw_rows::DOUBLE) AS median_rows, mad(raw_rows::DOUBLE) AS deviation
    FROM raw_unit_sizes
    GROUP BY ALL
)
SELECT
    force_name, batch_month, raw_rows AS row_count, median_rows, deviation,
    0.6745 * (raw_rows - median_rows) / nullif(deviation, 0) AS score,
    CASE WHEN score > 3.5 THEN 'high' WHEN score < -3.5 THEN 'low' ELSE 'usual' END AS verdict
FROM raw_unit_sizes JOIN forces USING (force_name)
