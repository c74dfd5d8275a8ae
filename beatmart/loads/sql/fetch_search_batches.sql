-- uses: chunk_records
WITH good AS (
    SELECT
        force_name, batch_month, fetch_id, attempt,
        coalesce(sum(len(records)), 0)::BIGINT AS record_count
    FROM search_fetches LEFT JOIN chunk_records USING (fetch_id)
    WHERE http_status = 200 AND attempt BETWEEN 1 AND 5
    GROUP BY ALL
    HAVING count(chunk_id) = count(records)
),
answers AS (
    SELECT * FROM good
    QUALIFY row_number() OVER (PARTITION BY force_name, batch_month ORDER BY attempt, fetch_id) = 1
)
SELECT
    force_name,
    batch_month,
    CASE WHEN fetch_id IS NULL THEN 'failed' WHEN record_count = 0 THEN 'empty' ELSE 'ok' END
        AS status,
    fetch_id,
    coalesce(attempt, 5) AS attempts,
    coalesce(record_count, 0) AS record_count
FROM (SELECT DISTINCT force_name, batch_month FROM search_fetches)
LEFT JOIN answers USING (force_name, batch_month)
