-- uses: fetch_search_batches, chunk_records
WITH records AS (
    SELECT force_name, batch_month, unnest(records) AS record
    FROM fetch_search_batches JOIN chunk_records USING (fetch_id)
)
SELECT force_name, batch_month, key, record ->> ('/' || key) AS value
FROM (SELECT *, unnest(json_keys(record)) AS key FROM records)
