SELECT broad_sde, unnest(generate_series(first_id, last_id)) AS sde_id
FROM (
    VALUES ('White', 1, 4), ('Other', 5, 7), ('Mixed', 8, 11), ('Black', 12, 14), ('Asian', 15, 19)
) AS bands(broad_sde, first_id, last_id)
