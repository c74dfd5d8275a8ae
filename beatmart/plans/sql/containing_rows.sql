-- uses: points_in_rings
SELECT DISTINCT lon, lat, row_id, fid, lsoa_code FROM points_in_rings WHERE inside
