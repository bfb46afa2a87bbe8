-- uses: latest_records
SELECT m.src_order, practice_code, m.pcn_code, m.sub_icb, supplier, extract_date,
       CASE WHEN r.src_order IS NULL THEN 'no_record'
            WHEN supplier IS NULL THEN 'null_supplier'
            ELSE 'ok' END AS match_status
FROM memberships m LEFT JOIN latest_records r USING (practice_code)
WHERE end_date IS NULL
