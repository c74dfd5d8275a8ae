-- uses: typed_searches
SELECT
    force_name, batch_month, loaded_at, raw.datetime, raw.location,
    concat_ws(
        ',',
        CASE WHEN raw.datetime IS NOT NULL AND search_date IS NULL THEN 'datetime' END,
        CASE WHEN raw.involved_person IS NOT NULL AND involved_person IS NULL
            THEN 'involved_person' END,
        CASE WHEN NOT json_valid(raw.location)
            OR ((raw.place ->> '$.latitude') IS NOT NULL AND lat IS NULL)
            OR ((raw.place ->> '$.longitude') IS NOT NULL AND lon IS NULL)
            OR ((raw.place ->> '$.street.id') IS NOT NULL AND street_id IS NULL)
            THEN 'location' END,
        CASE WHEN raw.outcome_linked_to_object_of_search IS NOT NULL
            AND outcome_linked_to_object IS NULL THEN 'outcome_linked_to_object_of_search' END,
        CASE WHEN NOT json_valid(raw.outcome_object) THEN 'outcome_object' END,
        CASE WHEN raw.removal_of_more_than_outer_clothing IS NOT NULL AND removal_clothing IS NULL
            THEN 'removal_of_more_than_outer_clothing' END
    ) AS bad_columns
FROM typed_searches
WHERE bad_columns <> ''
