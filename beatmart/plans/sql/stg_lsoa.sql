-- uses: boundary_rows
SELECT
    fid, lsoa_code, lsoa_name, lat, lon,
    kind AS geometry_kind,
    CASE WHEN kind = 'POINT' THEN 0 ELSE len(rings) END AS ring_count,
    len(flatten(parts)) AS vertex_count,
    list_min([pair[1] FOR pair IN flatten(parts)]) AS min_lon,
    list_min([pair[2] FOR pair IN flatten(parts)]) AS min_lat,
    list_max([pair[1] FOR pair IN flatten(parts)]) AS max_lon,
    list_max([pair[2] FOR pair IN flatten(parts)]) AS max_lat
FROM boundary_rows
