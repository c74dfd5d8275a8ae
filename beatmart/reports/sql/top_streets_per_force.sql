-- uses: typed_searches
SELECT
    force_name,
    (row_number() OVER (PARTITION BY force_name ORDER BY count(*) DESC, street_id))::INT
        AS street_rank,
    street_id,
    min(street_name) AS street_name,
    count(*) AS searches,
    count(DISTINCT search_date::DATE) AS active_days,
    count(*) / sum(count(*)) OVER (PARTITION BY force_name) AS share
FROM typed_searches
WHERE force_name IS NOT NULL AND street_id IS NOT NULL
GROUP BY force_name, street_id
QUALIFY street_rank <= 10
