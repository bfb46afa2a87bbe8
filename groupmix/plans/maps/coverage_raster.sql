-- uses: network_shares, ring_segments
WITH boxes AS (
    SELECT feature_id, color_index, polygon_no,
           range(floor(min(x0) / 100)::BIGINT, ceil(max(x0) / 100)::BIGINT) AS xs,
           range(floor(min(y0) / 100)::BIGINT, ceil(max(y0) / 100)::BIGINT) AS ys
    FROM ring_segments JOIN network_shares ON pcn_code = code
    WHERE color_index IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT feature_id, color_index, polygon_no, cell_x, cell_y,
           100 * cell_x + 50 AS x, 100 * cell_y + 50 AS y
    FROM boxes, unnest(xs) AS across (cell_x), unnest(ys) AS up (cell_y)
),
in_rings AS (
    SELECT cell_x, cell_y, feature_id, color_index, polygon_no, ring_no
    FROM cells JOIN ring_segments USING (feature_id, polygon_no)
    WHERE (y0 > y) != (y1 > y) AND x < x0 + (y - y0) / (y1 - y0) * (x1 - x0)
    GROUP BY ALL
    HAVING count(*) & 1 = 1
),
in_polygons AS (
    SELECT cell_x, cell_y, feature_id, color_index, polygon_no
    FROM in_rings
    GROUP BY ALL
    HAVING max(ring_no) = 1
)
SELECT cell_x::INTEGER AS cell_x, cell_y::INTEGER AS cell_y, max(feature_id) AS feature_id,
       arg_max(color_index, feature_id) AS color_index
FROM in_polygons
GROUP BY ALL
