-- uses: typed_searches, ethnicities
SELECT
    force_name, broad_sde, ode,
    count(*) AS searches,
    searches / sum(searches) OVER (PARTITION BY force_name, broad_sde) AS share,
    ode = broad_sde AS agrees,
    sum(if(agrees, searches, 0)) OVER by_force / sum(searches) OVER by_force AS force_agreement
FROM typed_searches JOIN ethnicities USING (sde)
WHERE ode IS NOT NULL AND broad_sde IS NOT NULL
GROUP BY force_name, broad_sde, ode
WINDOW by_force AS (PARTITION BY force_name)
