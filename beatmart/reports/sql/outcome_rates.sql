-- uses: typed_searches
WITH rates AS (
    SELECT
        force_name, search_object, ode,
        count(*) AS searches,
        count(*) FILTER (is_arrest) AS arrests,
        arrests / searches AS arrest_rate,
        count(outcome_linked_to_object) AS known,
        count(*) FILTER (outcome_linked_to_object) AS finds,
        finds / nullif(known, 0) AS find_rate
    FROM typed_searches
    WHERE involved_person
    GROUP BY force_name, search_object, ode
),
intervals AS (
    SELECT
        *,
        1.96 ** 2 / nullif(known, 0) AS pull,
        sqrt(pull * find_rate * (1 - find_rate) + pull * pull / 4) AS margin
    FROM rates
)
SELECT
    * EXCLUDE (pull, margin),
    if(find_rate = 0, 0, (find_rate + pull / 2 - margin) / (1 + pull)) AS find_low,
    (find_rate + pull / 2 + margin) / (1 + pull) AS find_high
FROM intervals
