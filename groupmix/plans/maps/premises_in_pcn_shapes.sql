-- uses: ring_segments
WITH level_with AS (
    SELECT *, (lon1 - lon0) * (lat - lat0) - (lat1 - lat0) * (lon - lon0) AS turn
    FROM premises JOIN ring_segments ON lat BETWEEN least(lat0, lat1) AND greatest(lat0, lat1)
    WHERE isfinite(lon)
),
rings AS (
    SELECT premises_id, feature_id, code, polygon_no, ring_no,
           bool_or(turn = 0 AND lon BETWEEN least(lon0, lon1) AND greatest(lon0, lon1)) AS touches,
           count(*) FILTER (lat1 > lat AND turn > 0 OR lat0 > lat AND turn < 0) & 1 = 1 AS encloses
    FROM level_with
    GROUP BY ALL
),
containing AS (
    SELECT DISTINCT premises_id, feature_id, code
    FROM rings
    WHERE if(ring_no = 1, encloses OR touches, encloses AND NOT touches)
    GROUP BY premises_id, feature_id, code, polygon_no
    HAVING max(ring_no) = 1
),
own AS (
    SELECT DISTINCT practice_code, pcn_code AS code, true AS is_own
    FROM memberships
    WHERE end_date IS NULL
)
SELECT premises_id, practice_code, count(feature_id) AS n_features, min(feature_id) AS feature_id,
       first(code ORDER BY feature_id) AS feature_code, count(is_own) > 0 AS in_own_pcn
FROM premises
LEFT JOIN containing USING (premises_id)
LEFT JOIN own USING (practice_code, code)
GROUP BY premises_id, practice_code
