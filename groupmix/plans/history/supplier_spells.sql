-- uses: monthly_records
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY practice_code ORDER BY month_start)
            - row_number() OVER (PARTITION BY practice_code, supplier ORDER BY month_start)
              AS island
    FROM monthly_records
)
SELECT practice_code, min(month_start) AS valid_from,
       lead(min(month_start)) OVER (PARTITION BY practice_code ORDER BY min(month_start))
           AS valid_to,
       supplier, count(*) AS n_months
FROM islands
GROUP BY practice_code, supplier, island
