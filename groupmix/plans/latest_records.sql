SELECT * EXCLUDE (supplier_name), supplier_name AS supplier
FROM supplier_records
WHERE practice_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY src_order DESC) = 1
