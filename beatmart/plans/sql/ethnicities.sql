-- uses: ethnic_bands
WITH labels AS (
    SELECT DISTINCT self_defined_ethnicity AS sde FROM searches_raw WHERE sde IS NOT NULL
)
SELECT sde, sde_id, broad_sde
FROM (SELECT sde, row_number() OVER (ORDER BY sde DESC) AS sde_id FROM labels)
LEFT JOIN ethnic_bands USING (sde_id)
