SELECT *
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM boundary_pages)
WHERE http_status = 200 AND attempt BETWEEN 1 AND 5 AND json_type(document) = 'OBJECT'
