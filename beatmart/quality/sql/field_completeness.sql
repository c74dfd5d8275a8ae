WITH cells AS (
    FROM searches_raw UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (force_name, batch_month, loaded_at)))
    )
)
SELECT
    force_name, batch_month, column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    (row_count - null_rows - blank_rows) / row_count AS filled_share,
    sum(row_count - null_rows - blank_rows) OVER months / sum(row_count) OVER months
        AS force_filled_share
FROM cells
GROUP BY force_name, batch_month, column_name
WINDOW months AS (PARTITION BY force_name, column_name)
