WITH rows AS (
    SELECT force_name, batch_month, loaded_at, [*COLUMNS(* EXCLUDE (loaded_at))] AS content
    FROM searches_raw
    WHERE force_name IS NOT NULL
),
loads AS (
    SELECT
        force_name, batch_month, loaded_at,
        count(*) AS size,
        list_sort(list(content)) AS contents
    FROM rows
    GROUP BY ALL
)
SELECT
    force_name,
    batch_month,
    count(*) AS loads,
    max(loaded_at) AS kept_loaded_at,
    arg_max(size, loaded_at) AS rows_kept,
    (sum(size) - arg_max(size, loaded_at))::BIGINT AS rows_removed,
    CASE WHEN count(*) > 1 THEN count(DISTINCT contents) = 1 END AS identical
FROM loads
GROUP BY force_name, batch_month
