-- uses: chunk_records
SELECT
    fetch_id, force_name, batch_month,
    count(records) FILTER (http_status = 200) AS accepted_chunks,
    count(*) - accepted_chunks AS rejected_chunks,
    coalesce(sum(len(records)) FILTER (http_status = 200), 0)::BIGINT AS stored_rows
FROM chunk_records LEFT JOIN search_fetches USING (fetch_id)
GROUP BY fetch_id, force_name, batch_month
