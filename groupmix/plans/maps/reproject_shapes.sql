-- uses: grid_positions
SELECT feature_id, polygon_no::INTEGER AS polygon_no, ring_no::INTEGER AS ring_no,
       position_no::INTEGER AS position_no, easting, northing
FROM grid_positions
