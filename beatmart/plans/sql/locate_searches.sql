-- uses: typed_searches, containing_rows
SELECT force_name, search_date, lon, lat, fid, lsoa_code
FROM typed_searches LEFT JOIN containing_rows USING (lon, lat)
