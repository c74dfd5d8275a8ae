-- uses: layer_totals, layer_positions
SELECT
    layer,
    total,
    count(*) FILTER (is_supplied) AS received,
    received IS NOT DISTINCT FROM total AS complete
FROM (SELECT DISTINCT layer FROM boundary_pages)
LEFT JOIN layer_totals USING (layer)
LEFT JOIN layer_positions USING (layer)
GROUP BY layer, total
