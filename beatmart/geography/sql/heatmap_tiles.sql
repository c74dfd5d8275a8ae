-- uses: search_positions
SELECT
    zoom,
    floor(2 ** zoom * (lon + 180) / 360)::BIGINT AS tile_x,
    floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::BIGINT
        AS tile_y,
    sum(searches)::BIGINT AS searches,
    sum(arrests)::BIGINT AS arrests
FROM (SELECT *, unnest([6, 8, 10, 12, 14, 16]) AS zoom FROM search_positions)
WHERE lon >= -180 AND lon < 180 AND abs(lat) <= 85
GROUP BY ALL
