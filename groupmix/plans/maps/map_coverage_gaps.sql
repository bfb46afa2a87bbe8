-- uses: counted_members, geometry_faults
WITH tallies AS (
    SELECT pcn_code, count(src_order) AS n_practices, count(feature_id) AS n_features,
           count(feature_id) - count(fault) AS n_drawable
    FROM (SELECT pcn_code, src_order FROM counted_members
          UNION ALL BY NAME
          SELECT f.code AS pcn_code, feature_id, fault
          FROM pcn_features f LEFT JOIN geometry_faults USING (feature_id))
    WHERE pcn_code IS NOT NULL
    GROUP BY pcn_code
)
SELECT pcn_code,
       CASE WHEN n_features = 0 THEN 'no_feature'
            WHEN n_practices = 0 THEN 'no_counts'
            WHEN n_drawable = 0 THEN 'no_geometry'
            WHEN n_features > 1 THEN 'repeated_feature' END AS gap,
       n_practices, n_features, n_drawable
FROM tallies
WHERE gap IS NOT NULL
