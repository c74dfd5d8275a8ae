WITH parsed AS (
    SELECT DISTINCT chunk_id, fetch_id, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM search_chunks
),
listed AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[*]' END AS items
    FROM parsed
)
SELECT
    chunk_id,
    fetch_id,
    CASE WHEN len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
        THEN items END AS records
FROM listed
