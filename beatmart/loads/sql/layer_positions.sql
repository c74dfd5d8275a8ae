-- uses: usable_responses, layer_totals
WITH pages AS (
    SELECT layer, response_id, result_offset, document -> '$.features[*]' AS features
    FROM usable_responses
    WHERE request_kind = 'page' AND json_type(document, '$.features') = 'ARRAY'
),
supplied AS (
    SELECT
        layer,
        response_id,
        result_offset + generate_subscripts(features, 1) - 1 AS feature_position,
        unnest(features) AS feature
    FROM pages
)
SELECT
    layer, feature_position,
    count(response_id) > 0 AS is_supplied,
    arg_min(feature, response_id) AS feature
FROM (SELECT layer, unnest(range(total)) AS feature_position FROM layer_totals)
LEFT JOIN supplied USING (layer, feature_position)
GROUP BY layer, feature_position
