-- uses: grid_positions
SELECT feature_id, a.code, polygon_no, ring_no, a.position_no,
       a.lon AS lon0, a.lat AS lat0, b.lon AS lon1, b.lat AS lat1,
       a.easting AS x0, a.northing AS y0, b.easting AS x1, b.northing AS y1,
       sqrt((x1 - x0) ** 2 + (y1 - y0) ** 2) AS metres
FROM grid_positions a JOIN grid_positions b USING (feature_id, polygon_no, ring_no)
WHERE b.position_no = a.position_no + 1
