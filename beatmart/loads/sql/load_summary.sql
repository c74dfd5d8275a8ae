-- uses: pending_work, fetch_search_batches, answer_cells
WITH batches AS (
    SELECT
        force_name, batch_month, record_count,
        list_sort(list_distinct(list(key) || ['force_name'])) AS names,
        count(value) FILTER (key <> 'force_name') + record_count AS filled
    FROM pending_work
    JOIN fetch_search_batches USING (force_name, batch_month)
    LEFT JOIN answer_cells USING (force_name, batch_month)
    WHERE status = 'ok'
    GROUP BY force_name, batch_month, record_count
)
SELECT
    force_name,
    batch_month,
    record_count AS row_count,
    array_to_string(names, ',') AS column_names,
    len(names) AS column_count,
    100 * (1 - filled / (record_count * len(names))) AS null_percentage
FROM batches
