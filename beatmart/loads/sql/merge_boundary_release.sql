-- uses: published_features, boundary_rows
WITH features AS (
    SELECT
        layer,
        feature_position,
        (feature ->> '$.attributes.FID')::BIGINT AS fid,
        feature ->> '$.attributes.LSOA21CD' AS lsoa_code,
        feature ->> '$.attributes.LSOA21NM' AS lsoa_name,
        try_cast(feature -> '$.geometry.rings' AS DOUBLE[][][]) AS sent
    FROM published_features
),
incoming AS (
    SELECT *, [if(ring[1] = ring[-1], ring, ring || [ring[1]]) FOR ring IN sent] AS rings
    FROM features
    WHERE lsoa_code IS NOT NULL AND list_min([len(ring) FOR ring IN sent]) >= 3
    QUALIFY row_number() OVER (PARTITION BY lsoa_code ORDER BY layer, feature_position) = 1
),
stored AS (
    SELECT * FROM boundary_rows
    WHERE lsoa_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lsoa_code ORDER BY fid) = 1
)
SELECT lsoa_code, fid, lsoa_name, len(flatten(parts)) AS vertex_count, 'kept' AS action
FROM stored ANTI JOIN incoming USING (lsoa_code)
UNION ALL
SELECT
    lsoa_code, incoming.fid, incoming.lsoa_name, len(flatten(incoming.rings)),
    CASE
        WHEN stored.row_id IS NULL THEN 'inserted'
        WHEN stored.rings IS DISTINCT FROM incoming.rings THEN 'redrawn'
        WHEN stored.lsoa_name IS DISTINCT FROM incoming.lsoa_name THEN 'renamed'
        ELSE 'unchanged'
    END
FROM incoming LEFT JOIN stored USING (lsoa_code)
