-- uses: members, latest_records
WITH listed AS (
    SELECT practice_code, count(*) FILTER (end_date IS NULL) AS n
    FROM memberships
    WHERE practice_code IS NOT NULL
    GROUP BY practice_code
)
SELECT practice_code,
       CASE WHEN n IS NULL THEN 'not_listed'
            WHEN n = 0 THEN 'ended'
            WHEN n > 1 THEN 'several_current'
            WHEN r.src_order IS NULL THEN 'no_record'
            WHEN r.supplier IS NULL THEN 'no_supplier'
            WHEN m.pcn_code IS NULL THEN 'no_pcn'
            WHEN m.pcn_code != r.pcn_code THEN 'pcn_differs'
            WHEN m.sub_icb != r.sub_icb THEN 'area_differs'
            ELSE 'agrees' END AS status,
       coalesce(n, 0) AS n_current, m.pcn_code AS sheet_pcn, r.pcn_code AS record_pcn
FROM listed
LEFT JOIN members m USING (practice_code)
FULL JOIN latest_records r USING (practice_code)
