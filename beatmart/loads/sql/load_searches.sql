-- uses: due_units, pending_work, fetch_search_batches, raw_unit_sizes
WITH units AS (
    SELECT
        force_name, batch_month, record_count, raw_rows,
        CASE
            WHEN pending_work.force_name IS NULL THEN 'skipped'
            WHEN status = 'ok' THEN 'loaded'
            ELSE coalesce(status, 'failed')
        END AS status
    FROM due_units
    LEFT JOIN pending_work USING (force_name, batch_month)
    LEFT JOIN fetch_search_batches USING (force_name, batch_month)
    LEFT JOIN raw_unit_sizes USING (force_name, batch_month)
)
SELECT
    force_name, batch_month, status,
    CASE WHEN status = 'loaded' THEN record_count ELSE coalesce(raw_rows, 0) END AS target_rows,
    status IN ('skipped', 'loaded') AS logged
FROM units
