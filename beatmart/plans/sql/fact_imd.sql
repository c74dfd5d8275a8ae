-- uses: stg_imd
FROM stg_imd
