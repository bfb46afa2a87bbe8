WITH marked AS (
    SELECT *,
           count(DISTINCT src_order) OVER practice AS n_of_practice,
           count(DISTINCT supplier_name) OVER practice AS n_suppliers
    FROM supplier_records
    WINDOW practice AS (PARTITION BY extract_date, practice_code)
)
SELECT extract_date,
       count(*) AS n_rows,
       count(DISTINCT src_order) AS n_records,
       count(DISTINCT practice_code) AS n_practices,
       count(DISTINCT src_order) FILTER (practice_code IS NULL) AS n_no_code,
       count(DISTINCT src_order) FILTER (supplier_name IS NULL) AS n_no_supplier,
       count(DISTINCT src_order) FILTER (coalesce(list_size, 0) <= 0) AS n_bad_size,
       count(DISTINCT practice_code) FILTER (n_of_practice > 1) AS n_repeated,
       count(DISTINCT practice_code) FILTER (n_suppliers > 1) AS n_conflicting
FROM marked
GROUP BY extract_date
