WITH outlined AS (
    SELECT
        *,
        regexp_replace(
            regexp_replace(upper(geometry_wkt), '[-+.\d][-+.\dE]*\s+[-+.\d][-+.\dE]*', 'p', 'g'),
            '\s', '', 'g'
        ).regexp_replace('\(p(,p)+\)', 'r', 'g') AS skeleton
    FROM lsoa_raw
)
SELECT
    row_number() OVER () AS row_id,
    fid,
    lsoa21cd AS lsoa_code,
    lsoa21nm AS lsoa_name,
    lat,
    lon,
    geometry_wkt,
    CASE
        WHEN skeleton = 'POINT(p)' THEN 'POINT'
        WHEN skeleton SIMILAR TO 'POLYGON\(r(,r)*\)' THEN 'POLYGON'
        WHEN skeleton SIMILAR TO 'MULTIPOLYGON\(\(r(,r)*\)(,\(r(,r)*\))*\)' THEN 'MULTIPOLYGON'
    END AS kind,
    CASE WHEN kind IS NOT NULL THEN [
        [regexp_extract_all(pair, '\S+')::DOUBLE[] FOR pair IN string_split(ring, ',')]
        FOR ring IN regexp_extract_all(geometry_wkt, '\(([^()]+)\)', 1)
    ] END AS parts,
    CASE WHEN kind <> 'POINT' THEN parts END AS rings
FROM outlined
