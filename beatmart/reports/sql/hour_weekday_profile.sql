-- uses: typed_searches
WITH timed AS (
    SELECT
        force_name, search_date,
        isodow(search_date) AS iso_weekday,
        hour(search_date) AS hour_of_day
    FROM typed_searches
    WHERE force_name IS NOT NULL AND search_date IS NOT NULL
),
days AS (
    SELECT
        force_name,
        count(*) AS total,
        bool_and(search_date::TIME = TIME '00:00:00') AS date_only,
        unnest(range(1, 8))::INT AS iso_weekday
    FROM timed
    GROUP BY force_name
)
SELECT
    force_name, iso_weekday, hour_of_day,
    count(search_date) AS searches,
    searches / total AS share,
    date_only
FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM days)
LEFT JOIN timed USING (force_name, iso_weekday, hour_of_day)
GROUP BY force_name, iso_weekday, hour_of_day, total, date_only
