-- uses: published_features
WITH cells AS (
    SELECT key, nullif(json_type(feature, '/attributes/' || key), 'NULL') AS kind
    FROM (SELECT feature, unnest(json_keys(feature, '$.attributes')) AS key FROM published_features)
)
SELECT
    key AS source_name,
    replace(replace(upper(key), '__', '_'), ' ', '_') AS column_name,
    CASE
        WHEN count(*) FILTER (kind LIKE '%BIGINT') = (SELECT count(*) FROM published_features)
            THEN 'NUMBER'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'FLOAT'
        ELSE 'STRING'
    END AS storage_type,
    count(kind) AS filled_rows
FROM cells
GROUP BY key
