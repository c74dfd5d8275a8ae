-- uses: boundary_rows, ring_edges, points_in_rings, nested_rings
WITH defects(row_id, defect) AS (
    SELECT row_id, 'repeated' FROM boundary_rows QUALIFY count(*) OVER (PARTITION BY fid) > 1
    UNION ALL SELECT row_id, 'no_code' FROM boundary_rows WHERE lsoa_code IS NULL
    UNION ALL
    SELECT row_id, 'shared_code' FROM boundary_rows
    WHERE lsoa_code IS NOT NULL
    QUALIFY count(DISTINCT fid) OVER (PARTITION BY lsoa_code) > 1
    UNION ALL
    SELECT row_id, if(geometry_wkt IS NULL, 'no_geometry', 'unreadable')
    FROM boundary_rows
    WHERE kind IS NULL
    UNION ALL SELECT row_id, 'not_polygon' FROM boundary_rows WHERE kind = 'POINT'
    UNION ALL
    SELECT row_id, 'self_crossing'
    FROM ring_edges AS a JOIN ring_edges AS b USING (row_id, ring_number)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
        AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
    UNION ALL SELECT row_id, 'nested_ring' FROM nested_rings
    UNION ALL
    SELECT row_id, 'label_outside'
    FROM boundary_rows ANTI JOIN (FROM points_in_rings WHERE inside) USING (row_id, lon, lat)
    WHERE rings IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
)
SELECT DISTINCT fid, defect, lsoa_code FROM defects JOIN boundary_rows USING (row_id)
