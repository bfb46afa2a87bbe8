-- uses: membership_periods
WITH days AS (SELECT DISTINCT extract_date AS as_of FROM supplier_records),
networks AS (
    SELECT as_of, practice_code, pcn_code
    FROM days JOIN membership_periods
        ON first_day <= as_of AND (end_date IS NULL OR last_day >= as_of)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, practice_code ORDER BY first_day DESC, src_order DESC) = 1
),
suppliers AS (
    SELECT as_of, practice_code, supplier_name
    FROM days JOIN supplier_records ON extract_date <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, practice_code ORDER BY extract_date DESC, src_order DESC) = 1
)
SELECT as_of, pcn_code,
       count(*) FILTER (supplier_name = 'EMIS') AS n_emis,
       count(*) FILTER (supplier_name = 'TPP') AS n_tpp,
       count(*) FILTER (supplier_name NOT IN ('EMIS', 'TPP')) AS n_other
FROM networks JOIN suppliers USING (as_of, practice_code)
WHERE pcn_code IS NOT NULL AND supplier_name IS NOT NULL
GROUP BY ALL
