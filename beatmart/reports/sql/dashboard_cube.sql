-- uses: labelled_facts
SELECT
    grouping(force_name, search_quarter, broad_sde, search_object)::INT AS totalled,
    force_name, search_quarter, broad_sde, search_object,
    count(*) AS searches,
    count(*) FILTER (is_arrest) AS arrests,
    count(*) FILTER (outcome_linked_to_object) AS finds,
    count(*) FILTER (search_type = 'Person and Vehicle search') AS vehicle_searches,
    count(DISTINCT lsoa_code) AS areas
FROM (
    SELECT *, year(search_date) || '-Q' || quarter(search_date) AS search_quarter
    FROM labelled_facts
)
GROUP BY CUBE (force_name, search_quarter, broad_sde, search_object)
HAVING count(*) > 0
