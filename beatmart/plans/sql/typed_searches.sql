WITH parsed AS (
    SELECT
        *,
        CASE WHEN json_valid(location) THEN location::JSON END AS place,
        CASE WHEN json_valid(outcome_object) THEN outcome_object::JSON END AS result,
        MAP {
            'true': true, 't': true, 'yes': true, 'y': true, '1': true,
            'false': false, 'f': false, 'no': false, 'n': false, '0': false
        } AS flags
    FROM searches_raw
)
SELECT
    row_number() OVER () AS search_number,
    age_range,
    outcome,
    flags[lower(trim(involved_person))] AS involved_person,
    self_defined_ethnicity AS sde,
    officer_defined_ethnicity AS ode,
    gender,
    legislation,
    flags[lower(trim(outcome_linked_to_object_of_search))] AS outcome_linked_to_object,
    flags[lower(trim(removal_of_more_than_outer_clothing))] AS removal_clothing,
    try_cast(
        regexp_extract(datetime, '^(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d[.\d]*)?)?)(Z|[+-].*)?$', 1)
        AS TIMESTAMP
    ) AS search_date,
    try_cast(place ->> '$.latitude' AS DOUBLE) AS lat,
    try_cast(place ->> '$.longitude' AS DOUBLE) AS lon,
    try_cast(place ->> '$.street.id' AS BIGINT) AS street_id,
    place ->> '$.street.name' AS street_name,
    result ->> '$.name' AS search_outcome,
    operation,
    type AS search_type,
    operation_name,
    object_of_search AS search_object,
    force_name,
    batch_month,
    loaded_at,
    coalesce(outcome = 'Arrest', false) AS is_arrest,
    struct_pack(
        datetime, location, place, outcome_object, involved_person := parsed.involved_person,
        outcome_linked_to_object_of_search, removal_of_more_than_outer_clothing
    ) AS raw
FROM parsed
