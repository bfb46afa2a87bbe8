-- uses: counted_members, pcn_shape_measures, ring_segments
WITH land AS (
    SELECT code AS pcn_code, arg_min(area_m2, feature_id) / 1e6 AS km2
    FROM pcn_shape_measures SEMI JOIN ring_segments USING (feature_id)
    GROUP BY code
),
plots AS (
    SELECT supplier, km2 / count(*) OVER (PARTITION BY pcn_code) AS km2
    FROM counted_members JOIN land USING (pcn_code)
)
SELECT supplier, count(*) AS n_practices, sum(km2) AS land_km2,
       count(*) / sum(count(*)) OVER () AS practice_share,
       sum(km2) / nullif(sum(sum(km2)) OVER (), 0) AS land_share
FROM plots
GROUP BY supplier
