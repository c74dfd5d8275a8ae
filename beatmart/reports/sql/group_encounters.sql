-- uses: typed_searches
SELECT
    force_name, street_id, search_date, loaded_at,
    count(*) AS people,
    count(*) FILTER (age_range IN ('under 10', '10-17')) AS children,
    count(*) FILTER (is_arrest) AS arrests,
    count(DISTINCT ode) AS ethnicities
FROM typed_searches
WHERE involved_person AND force_name IS NOT NULL AND street_id IS NOT NULL
    AND search_date::TIME <> TIME '00:00:00'
GROUP BY ALL
HAVING people >= 2
