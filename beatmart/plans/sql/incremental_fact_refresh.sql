-- uses: keyed_facts
SELECT
    lsoa_code, force_id, sde_id, outcome_id,
    count(*) AS searches,
    count(*) FILTER (loaded_at >= TIMESTAMP '2025-07-01') AS added,
    max(search_date) AS last_search
FROM keyed_facts
GROUP BY ALL
