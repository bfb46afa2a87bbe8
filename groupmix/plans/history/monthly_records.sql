SELECT practice_code, date_trunc('month', extract_date)::DATE AS month_start,
       supplier_name AS supplier, sub_icb, list_size
FROM supplier_records
WHERE practice_code IS NOT NULL AND supplier_name IS NOT NULL AND extract_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY practice_code, month_start ORDER BY src_order DESC) = 1
