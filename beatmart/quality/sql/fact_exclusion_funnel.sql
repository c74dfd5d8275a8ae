-- uses: typed_searches, labelled_facts
WITH fates AS (
    SELECT
        force_name, batch_month, matches,
        CASE
            WHEN ode IS NULL THEN 'no_ode'
            WHEN involved_person IS NOT TRUE THEN 'no_person'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN matches IS NULL THEN 'no_area'
            ELSE 'kept'
        END AS fate
    FROM typed_searches
    LEFT JOIN (SELECT search_number, count(*) AS matches FROM labelled_facts GROUP BY ALL)
        USING (search_number)
)
SELECT
    force_name,
    batch_month,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'no_ode') AS no_ode,
    count(*) FILTER (fate = 'no_person') AS no_person,
    count(*) FILTER (fate = 'no_position') AS no_position,
    count(*) FILTER (fate = 'no_area') AS no_area,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (matches > 1) AS multiplied,
    coalesce(sum(matches), 0)::BIGINT AS fact_rows
FROM fates
GROUP BY ALL
