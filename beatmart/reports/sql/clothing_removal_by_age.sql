-- uses: typed_searches
WITH counts AS (
    SELECT
        force_name, age_range, gender,
        count(*) AS searches,
        count(removal_clothing) AS known,
        count(*) FILTER (removal_clothing) AS removals,
        count(*) FILTER (removal_clothing AND NOT outcome_linked_to_object) AS fruitless
    FROM typed_searches
    WHERE involved_person AND force_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    removals / nullif(known, 0) AS removal_rate,
    (
        SELECT sum(other.removals) / nullif(sum(other.known), 0)
        FROM counts AS other
        WHERE other.force_name <> own.force_name
            AND other.age_range IS NOT DISTINCT FROM own.age_range
            AND other.gender IS NOT DISTINCT FROM own.gender
    ) AS others_rate
FROM counts AS own
