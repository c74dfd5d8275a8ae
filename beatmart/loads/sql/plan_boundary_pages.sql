-- uses: layer_positions
SELECT
    layer,
    feature_position // 500 * 500 AS page_offset,
    count(*) AS expected,
    count(*) FILTER (is_supplied) AS received,
    min(feature_position) FILTER (NOT is_supplied) AS first_missing
FROM layer_positions
GROUP BY ALL
