-- uses: chunk_records
SELECT fetch_id, chunk_id
FROM chunk_records JOIN search_fetches USING (fetch_id)
WHERE records IS NULL AND http_status = 200 AND attempt BETWEEN 1 AND 5
