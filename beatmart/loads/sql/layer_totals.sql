-- uses: usable_responses
SELECT layer, arg_min(coalesce((document ->> 'count')::BIGINT, 0), response_id) AS total
FROM usable_responses
WHERE request_kind = 'count'
GROUP BY layer
