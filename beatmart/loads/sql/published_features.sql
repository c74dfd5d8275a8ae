-- uses: layer_positions
SELECT * FROM layer_positions QUALIFY bool_and(is_supplied) OVER (PARTITION BY layer)
