WITH mentions AS (
    SELECT force_name, batch_month, loaded_at FROM searches_raw
    UNION ALL BY NAME
    SELECT * FROM load_log WHERE endpoint = 'stop_search'
)
SELECT
    force_name,
    batch_month,
    count(endpoint) AS log_entries,
    count(loaded_at) AS raw_rows,
    count(DISTINCT loaded_at) AS loads,
    max(logged_at) AS last_logged_at,
    CASE
        WHEN raw_rows = 0 THEN 'no_rows'
        WHEN log_entries = 0 THEN 'not_logged'
        WHEN loads > 1 THEN 'reloaded'
        ELSE 'ok'
    END AS status
FROM mentions
WHERE force_name IS NOT NULL AND batch_month IS NOT NULL
GROUP BY force_name, batch_month
