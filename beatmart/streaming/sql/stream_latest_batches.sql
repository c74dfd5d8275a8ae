SELECT
    force_name, batch_month, loaded_at,
    count(*) AS searches,
    count(*) FILTER (outcome = 'Arrest') AS arrests
FROM searches_raw
WHERE force_name IS NOT NULL
GROUP BY force_name, batch_month, loaded_at
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY force_name, batch_month)
