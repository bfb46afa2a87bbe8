-- uses: monthly_records
SELECT date_trunc('quarter', later.month_start)::DATE AS quarter_start,
       earlier.supplier AS from_supplier, later.supplier AS to_supplier,
       count(*) AS n_switches,
       count(DISTINCT later.practice_code) AS n_practices,
       sum(if(later.list_size > 0, later.list_size, 0))::BIGINT AS n_patients
FROM monthly_records later
ASOF JOIN monthly_records earlier
    ON later.practice_code = earlier.practice_code AND later.month_start > earlier.month_start
GROUP BY ALL
HAVING from_supplier != to_supplier
