-- uses: force_area_counts
SELECT
    force_name,
    home_force,
    sum(searches)::BIGINT AS searches,
    count(*) AS areas,
    sum(searches) / sum(sum(searches)) OVER (PARTITION BY force_name) AS share,
    force_name <> home_force AS away
FROM force_area_counts
GROUP BY force_name, home_force
