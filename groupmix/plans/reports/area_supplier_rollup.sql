-- uses: member_suppliers
WITH placed AS (
    SELECT unnest(['sub_icb', 'icb', 'region', 'all']) AS area_level,
           unnest([sub_icb, icb_code, region_code, NULL]) AS area_code,
           supplier
    FROM member_suppliers LEFT JOIN areas USING (sub_icb)
    WHERE supplier IS NOT NULL
)
SELECT area_level, area_code, supplier, count(*) AS n_practices,
       count(*) / sum(count(*)) OVER (PARTITION BY area_level, area_code) AS share
FROM placed
GROUP BY area_level, area_code, supplier
