-- uses: membership_periods
WITH turning_days AS (
    SELECT practice_code, first_day AS day FROM membership_periods
    UNION SELECT practice_code, last_day + 1 FROM membership_periods
    UNION SELECT practice_code, extract_date FROM supplier_records
),
states AS (
    SELECT practice_code, day,
           (SELECT pcn_code FROM membership_periods m
            WHERE m.practice_code = d.practice_code
                AND first_day <= day AND (end_date IS NULL OR last_day >= day)
            ORDER BY first_day DESC, src_order DESC LIMIT 1) AS pcn_code,
           (SELECT supplier_name FROM supplier_records r
            WHERE r.practice_code = d.practice_code AND extract_date <= day
            ORDER BY extract_date DESC, src_order DESC LIMIT 1) AS supplier
    FROM turning_days d
    WHERE practice_code IS NOT NULL AND day <= DATE '9999-12-31'
),
changes AS (
    FROM states
    WINDOW by_day AS (PARTITION BY practice_code ORDER BY day)
    QUALIFY pcn_code IS DISTINCT FROM lag(pcn_code) OVER by_day
        OR supplier IS DISTINCT FROM lag(supplier) OVER by_day
),
runs AS (
    SELECT practice_code, day AS valid_from,
           lead(day) OVER (PARTITION BY practice_code ORDER BY day) - 1 AS valid_to,
           pcn_code, supplier
    FROM changes
)
FROM runs WHERE pcn_code IS NOT NULL OR supplier IS NOT NULL
