-- uses: labelled_facts
SELECT
    lsoa_code, lsoa_name, count(search_number) AS searches, count(*) FILTER (is_arrest) AS arrests
FROM (SELECT lsoa21cd AS lsoa_code, min(lsoa21nm) AS lsoa_name FROM lsoa_raw GROUP BY ALL)
LEFT JOIN labelled_facts USING (lsoa_code)
WHERE lsoa_code IS NOT NULL
GROUP BY ALL
