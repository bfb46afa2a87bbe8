-- uses: network_shares
WITH stops AS (
    SELECT unnest(['3B4CC0', '6282EA', '8DB0FE', 'B8D0F9', 'DDDDDD',
                   'F5C4AD', 'F49A7B', 'DE604D', 'B40426']) AS rgb,
           unnest(range(9)) AS stop_no
),
weighted AS (
    SELECT *, greatest(1 - abs(color_index / 255 * 8 - stop_no), 0) / 255 AS weight
    FROM network_shares, stops
)
SELECT pcn_code, emis_proportion, color_index,
       sum(weight * ('0x' || rgb[1:2])::INTEGER) AS red,
       sum(weight * ('0x' || rgb[3:4])::INTEGER) AS green,
       sum(weight * ('0x' || rgb[5:6])::INTEGER) AS blue,
       (color_index IS NOT NULL)::DOUBLE AS alpha
FROM weighted
GROUP BY ALL
