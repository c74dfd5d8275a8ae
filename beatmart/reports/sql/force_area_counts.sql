-- uses: labelled_facts
SELECT
    lsoa_code,
    force_name,
    count(*) AS searches,
    first(force_name) OVER (PARTITION BY lsoa_code ORDER BY count(*) DESC, force_name) AS home_force
FROM labelled_facts
WHERE force_name IS NOT NULL
GROUP BY lsoa_code, force_name
