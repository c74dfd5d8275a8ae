-- uses: typed_searches, containing_rows, ethnicities
SELECT typed_searches.* EXCLUDE (raw), lsoa_code, sde_id, broad_sde
FROM typed_searches
JOIN containing_rows USING (lon, lat)
LEFT JOIN ethnicities USING (sde)
WHERE ode IS NOT NULL AND involved_person AND lsoa_code IS NOT NULL
