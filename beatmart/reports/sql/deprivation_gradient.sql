-- uses: area_profile
WITH deciles AS (
    SELECT
        imd_decile,
        count(*) AS areas,
        sum(searches)::BIGINT AS searches,
        sum(arrests)::BIGINT AS arrests,
        sum(population)::BIGINT AS population,
        CASE WHEN sum(population) > 0 THEN 1000 * sum(searches) / sum(population) END AS rate
    FROM area_profile
    GROUP BY imd_decile
)
SELECT
    *,
    arrests / nullif(searches, 0) AS arrest_share,
    searches / nullif((SELECT sum(searches) FROM deciles), 0) AS search_share,
    rate / nullif((SELECT rate FROM deciles WHERE imd_decile = 10), 0) AS ratio_to_least_deprived
FROM deciles
