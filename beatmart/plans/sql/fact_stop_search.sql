-- uses: keyed_facts
SELECT
    age_range, outcome_id, sde_id, ode_id, gender, leg_id, outcome_linked_to_object,
    removal_clothing, search_date, lon, lat, street_id, street_name,
    CASE search_type WHEN 'Person search' THEN false WHEN 'Person and Vehicle search' THEN true END
        AS vehicle_in_search,
    obj_id, force_id, lsoa_code
FROM keyed_facts
