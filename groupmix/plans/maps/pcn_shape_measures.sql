-- uses: grid_positions, ring_segments
WITH triangles AS (
    SELECT *, first(x0) OVER ring AS ox, first(y0) OVER ring AS oy,
           ((x0 - ox) * (y1 - oy) - (x1 - ox) * (y0 - oy)) / 2 AS part
    FROM ring_segments
    WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no ORDER BY position_no)
),
rings AS (
    SELECT feature_id, code, abs(sum(part)) * if(ring_no = 1, 1, -1) AS area, sum(metres) AS metres,
           sum(part * (ox + x0 + x1) / 3) / nullif(sum(part), 0) AS x,
           sum(part * (oy + y0 + y1) / 3) / nullif(sum(part), 0) AS y
    FROM triangles
    GROUP BY feature_id, code, polygon_no, ring_no
)
SELECT feature_id, code, sum(area) AS area_m2, sum(metres) AS perimeter_m,
       if(area_m2 > 0, sum(area * x) / area_m2, NULL) AS centre_easting,
       if(area_m2 > 0, sum(area * y) / area_m2, NULL) AS centre_northing
FROM rings
GROUP BY feature_id, code
UNION ALL
SELECT feature_id, code, 0, 0, easting, northing FROM grid_positions WHERE type = 'Point'
