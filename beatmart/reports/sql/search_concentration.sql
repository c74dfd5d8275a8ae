-- uses: force_area_counts
WITH forces AS (
    SELECT
        force_name,
        count(*) AS areas,
        sum(searches)::BIGINT AS searches,
        list(searches ORDER BY searches DESC) AS counts
    FROM force_area_counts
    GROUP BY force_name
)
SELECT
    force_name, areas, searches,
    list_sum(counts[:(areas + 9) // 10]) / searches AS top_tenth_share,
    list_min([n FOR n IN generate_series(1, areas) IF 2 * list_sum(counts[:n]) >= searches])
        AS areas_for_half,
    list_sum([list_sum([abs(a - b) FOR b IN counts]) FOR a IN counts]) / (2 * areas * searches)
        AS gini
FROM forces
