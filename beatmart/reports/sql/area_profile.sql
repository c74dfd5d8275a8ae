-- uses: area_counts, stg_demographics
WITH figures AS (
    SELECT
        area_counts.*,
        coalesce(residents, 0)::BIGINT AS population,
        imd_decile,
        CASE WHEN residents > 0 THEN 1000 * searches / residents END AS rate
    FROM area_counts
    LEFT JOIN (SELECT lsoa_code, sum(pop_count) AS residents FROM stg_demographics GROUP BY ALL)
        USING (lsoa_code)
    LEFT JOIN (SELECT lsoa_code_2021, min(imd_decile) AS imd_decile FROM imd_raw GROUP BY ALL)
        ON lsoa_code_2021 = lsoa_code
)
SELECT
    *, CASE WHEN rate IS NOT NULL THEN rank() OVER (ORDER BY rate DESC NULLS LAST) END AS rate_rank
FROM figures
