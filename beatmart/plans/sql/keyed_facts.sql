-- uses: labelled_facts, label_dims
SELECT
    *,
    (SELECT label_id FROM label_dims WHERE dimension = 'outcome_dim' AND label = outcome)
        AS outcome_id,
    (SELECT label_id FROM label_dims WHERE dimension = 'ode_dim' AND label = ode) AS ode_id,
    (SELECT label_id FROM label_dims WHERE dimension = 'legislation_dim' AND label = legislation)
        AS leg_id,
    (SELECT label_id FROM label_dims
        WHERE dimension = 'search_object_dim' AND label = search_object)
        AS obj_id,
    (SELECT label_id FROM label_dims WHERE dimension = 'forces_dim' AND label = force_name)
        AS force_id
FROM labelled_facts
