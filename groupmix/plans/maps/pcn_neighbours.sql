-- uses: ring_segments
WITH sides AS (
    SELECT code, list_sort([[lon0, lat0], [lon1, lat1]]) AS ends, min(metres) AS metres
    FROM ring_segments
    WHERE lon0 != lon1 OR lat0 != lat1
    GROUP BY ALL
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_segments, sum(a.metres) AS border_m
FROM sides a JOIN sides b USING (ends)
WHERE a.code < b.code
GROUP BY ALL
