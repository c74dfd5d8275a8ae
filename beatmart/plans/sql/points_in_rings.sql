-- uses: typed_searches, boundary_rows, ring_edges
WITH points AS (
    SELECT lon, lat FROM typed_searches
    UNION SELECT lon, lat FROM boundary_rows
    UNION SELECT x1, y1 FROM ring_edges WHERE edge_number = 1
),
boxes AS (
    SELECT row_id, ring_number, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM ring_edges
    GROUP BY ALL
),
candidates AS MATERIALIZED (
    SELECT lon, lat, row_id, ring_number
    FROM points JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north
)
SELECT
    lon, lat, row_id, ring_number, fid, lsoa_code,
    bool_or(
        (x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
        AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
        AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    ) AS on_edge,
    NOT on_edge AND count(*) FILTER (
        (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / nullif(y2 - y1, 0)
    ) % 2 = 1 AS inside
FROM candidates JOIN ring_edges USING (row_id, ring_number)
GROUP BY lon, lat, row_id, ring_number, fid, lsoa_code
