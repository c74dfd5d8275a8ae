-- uses: due_units, raw_unit_sizes
WITH missing AS (
    SELECT
        *,
        strptime(batch_month, '%Y-%m') AS month,
        row_number() OVER (PARTITION BY force_name ORDER BY batch_month) AS position
    FROM due_units ANTI JOIN raw_unit_sizes USING (force_name, batch_month)
),
runs AS (
    SELECT
        force_name,
        min(batch_month) AS first_month,
        max(batch_month) AS last_month,
        count(*) AS missing_months,
        strftime(min(month) - INTERVAL 1 MONTH, '%Y-%m') AS batch_month
    FROM missing
    GROUP BY force_name, year(month) * 12 + month(month) - position
)
SELECT
    runs.* EXCLUDE (batch_month),
    last_month = '2025-12' AS ongoing,
    CASE WHEN first_month > '2024-01' THEN raw_rows END AS rows_before
FROM runs LEFT JOIN raw_unit_sizes USING (force_name, batch_month)
