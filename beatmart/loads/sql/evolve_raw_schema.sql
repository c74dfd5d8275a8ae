-- uses: fetch_search_batches, answer_cells
WITH stored AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (loaded_at))) FROM searches_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE filled
),
appended AS (SELECT coalesce(sum(record_count), 0) AS records FROM fetch_search_batches),
parts AS (
    SELECT column_name, filled, false AS added FROM stored
    UNION ALL SELECT unnest(['force_name', 'batch_month']), records, false FROM appended
    UNION ALL
    SELECT lower(key), count(value), true
    FROM answer_cells
    WHERE lower(key) NOT IN ('force_name', 'batch_month')
    GROUP BY ALL
)
SELECT
    column_name,
    bool_and(added) AS added,
    sum(filled)::BIGINT AS filled_rows,
    ((SELECT count(*) FROM searches_raw) + (FROM appended) - sum(filled))::BIGINT AS null_rows
FROM parts
GROUP BY column_name
