-- uses: latest_records
WITH newest AS (
    SELECT * FROM supplier_records
    QUALIFY row_number() OVER (
        PARTITION BY practice_code ORDER BY extract_date DESC NULLS LAST, src_order DESC) = 1
)
SELECT practice_code, l.supplier AS last_supplier, l.extract_date AS last_extract_date,
       n.supplier_name AS newest_supplier, n.extract_date AS newest_extract_date
FROM latest_records l JOIN newest n USING (practice_code)
WHERE l.supplier IS DISTINCT FROM n.supplier_name
