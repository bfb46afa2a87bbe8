WITH documents AS (
    SELECT feature_id, code, geometry, if(json_valid(geometry), geometry, NULL)::JSON AS doc
    FROM pcn_features
),
typed AS (
    SELECT feature_id, code, geometry IS NULL AS is_missing,
           json_type(doc) = 'OBJECT' AS is_object, doc ->> 'type' AS type,
           CASE type WHEN 'MultiPolygon' THEN doc -> 'coordinates'
                     WHEN 'Polygon' THEN json_array(doc -> 'coordinates')
                     WHEN 'Point' THEN json_array(json_array(json_array(doc -> 'coordinates')))
           END AS item
    FROM documents
),
-- Anything but a non-empty list opens to a single null item.
polygons AS (
    SELECT * REPLACE (item -> (polygon_no - 1) AS item)
    FROM (SELECT *, 1 + unnest(range(greatest(json_array_length(item)::BIGINT, 1))) AS polygon_no
          FROM typed)
),
rings AS (
    SELECT * EXCLUDE (item), json_extract(item -> (ring_no - 1), '$[*]') AS items
    FROM (SELECT *, 1 + unnest(range(greatest(json_array_length(item)::BIGINT, 1))) AS ring_no
          FROM polygons)
)
SELECT * EXCLUDE (item),
       json_array_length(item) >= 2
           AND list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE'], json_type(item, '$[*]')) AS is_numbers,
       try_cast(item ->> 0 AS DOUBLE) AS lon,
       try_cast(item ->> 1 AS DOUBLE) AS lat
FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
             1 + unnest(range(greatest(len(items), 1))) AS position_no
      FROM rings)
