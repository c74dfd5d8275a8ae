-- uses: area_adjacency
SELECT lsoa_code, neighbour_code FROM area_adjacency
UNION ALL SELECT neighbour_code, lsoa_code FROM area_adjacency
