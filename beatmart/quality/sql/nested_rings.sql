-- uses: ring_edges, points_in_rings
SELECT own.row_id, own.ring_number, count(*) AS depth
FROM ring_edges AS own
JOIN points_in_rings AS around ON around.row_id = own.row_id AND lon = x1 AND lat = y1
WHERE edge_number = 1 AND inside
GROUP BY ALL
