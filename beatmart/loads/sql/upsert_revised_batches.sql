-- uses: fetch_search_batches, raw_unit_sizes
SELECT
    force_name,
    batch_month,
    CASE WHEN status IS NULL THEN 'kept' WHEN raw_rows IS NULL THEN 'inserted' ELSE 'replaced' END
        AS action,
    coalesce(raw_rows, 0) AS rows_before,
    coalesce(record_count, raw_rows) AS rows_after
FROM raw_unit_sizes
FULL JOIN (FROM fetch_search_batches WHERE status = 'ok') USING (force_name, batch_month)
