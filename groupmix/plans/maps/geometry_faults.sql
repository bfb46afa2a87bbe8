-- uses: parsed_positions
WITH rings AS (
    SELECT feature_id, code, is_missing, is_object, type, polygon_no, ring_no,
           bool_and(is_numbers IS TRUE) AS all_numbers,
           count(*) >= 4 AND arg_min([lon, lat], position_no) = arg_max([lon, lat], position_no)
               AS is_closed,
           bool_and(lon BETWEEN -9 AND 3 AND lat BETWEEN 49 AND 61) AS in_range
    FROM parsed_positions
    GROUP BY ALL
)
SELECT feature_id, code,
       CASE WHEN is_missing THEN 'missing'
            WHEN is_object IS NOT TRUE THEN 'not_json'
            WHEN (type IN ('Point', 'Polygon', 'MultiPolygon')) IS NOT TRUE THEN 'other_type'
            WHEN NOT bool_and(all_numbers) THEN 'bad_coordinates'
            WHEN type != 'Point' AND NOT bool_and(is_closed) THEN 'bad_ring'
            WHEN NOT bool_and(in_range) THEN 'out_of_range' END AS fault
FROM rings
GROUP BY feature_id, code, is_missing, is_object, type
HAVING fault IS NOT NULL
