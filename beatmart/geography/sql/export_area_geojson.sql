-- uses: area_profile, boundary_rows, nested_rings
WITH shapes AS (
    SELECT
        lsoa_code,
        rings,
        (SELECT count(*) FROM nested_rings WHERE row_id = own.row_id AND depth % 2 = 1) AS holes
    FROM boundary_rows AS own
    WHERE rings IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lsoa_code ORDER BY fid) = 1
)
SELECT
    lsoa_code, lsoa_name, searches, rate, imd_decile,
    len(rings) - holes AS polygons,
    holes,
    len(flatten(rings)) AS vertex_count
FROM area_profile JOIN shapes USING (lsoa_code)
