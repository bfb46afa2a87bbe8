-- uses: counted_members, parent_areas
WITH suppliers AS (SELECT DISTINCT supplier FROM counted_members),
networks AS (
    SELECT *, row_number() OVER (ORDER BY pcn_code) AS record_no
    FROM parent_areas SEMI JOIN counted_members USING (pcn_code)
),
fields (record_no, section, supplier, text) AS (
    SELECT 0, 0, NULL, 'pcn_code'
    UNION ALL SELECT 0, 1, supplier, supplier FROM suppliers
    UNION ALL SELECT 0, 2, NULL, 'sub_ICB'
    UNION ALL SELECT record_no, 0, NULL, pcn_code FROM networks
    UNION ALL SELECT record_no, 1, supplier, count(src_order)::VARCHAR
              FROM networks CROSS JOIN suppliers
              LEFT JOIN counted_members USING (pcn_code, supplier)
              GROUP BY record_no, supplier
    UNION ALL SELECT record_no, 2, NULL, coalesce(sub_icb, '') FROM networks
)
SELECT record_no,
       string_agg(
           if(regexp_matches(text, '[,"\r\n]'), '"' || replace(text, '"', '""') || '"', text),
           ',' ORDER BY section, supplier) AS record
FROM fields
GROUP BY record_no
