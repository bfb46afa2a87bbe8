-- uses: latest_records
WITH located AS (
    SELECT practice_code, supplier, lon, lat
    FROM premises JOIN latest_records USING (practice_code)
    WHERE lon BETWEEN -9 AND 3 AND lat BETWEEN 49 AND 61 AND supplier IN ('EMIS', 'TPP')
        -- Parquet statistics leave out NaN, so DuckDB may skip the range test for it.
        AND NOT isnan(lon + lat)
    QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY premises_id) = 1
),
closest AS (
    SELECT a.practice_code,
           min({'metres': 2 * 6371008.8 * asin(sqrt(
                    sin(radians(b.lat - a.lat) / 2) ** 2
                    + cos(radians(a.lat)) * cos(radians(b.lat))
                        * sin(radians(b.lon - a.lon) / 2) ** 2)),
                'code': b.practice_code}) AS rival
    FROM located a JOIN located b ON a.supplier != b.supplier
    GROUP BY a.practice_code
)
SELECT practice_code, supplier, rival.code AS rival_code, rival.metres AS distance_m
FROM located LEFT JOIN closest USING (practice_code)
