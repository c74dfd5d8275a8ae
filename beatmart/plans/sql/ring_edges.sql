-- uses: boundary_rows
WITH rings AS (
    SELECT
        row_id, fid, lsoa_code,
        generate_subscripts(rings, 1) AS ring_number,
        unnest(rings) AS ring
    FROM boundary_rows
),
edges AS (
    SELECT
        * EXCLUDE (ring),
        unnest(range(1, len(ring))) AS edge_number,
        unnest(ring[:-2]) AS tail,
        unnest(ring[2:]) AS head
    FROM rings
)
SELECT * EXCLUDE (tail, head), tail[1] AS x1, tail[2] AS y1, head[1] AS x2, head[2] AS y2
FROM edges
