SELECT lsoa_code_2021 AS lsoa21cd, lsoa_name_2021 AS lsoa21nm, imd_rank, imd_decile FROM imd_raw
