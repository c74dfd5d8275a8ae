-- uses: labelled_facts
SELECT
    lsoa_code,
    strftime(search_date, '%Y-%m') AS search_month,
    count(*) AS searches,
    count(*) FILTER (is_arrest) AS arrests,
    max(loaded_at) AS last_loaded_at
FROM labelled_facts
GROUP BY ALL
