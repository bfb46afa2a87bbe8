-- uses: membership_periods
WITH sound AS (
    SELECT src_order, practice_code, first_day, coalesce(last_day, DATE '20000-01-01') AS last_day
    FROM membership_periods
    WHERE first_day IS NOT NULL AND (end_date IS NULL OR first_day <= last_day)
),
faults (src_order, fault) AS (
    SELECT src_order, 'bad_start' FROM membership_periods WHERE first_day IS NULL
    UNION
    SELECT src_order, 'bad_end' FROM membership_periods
    WHERE end_date IS NOT NULL AND last_day IS NULL
    UNION
    SELECT src_order, 'reversed' FROM membership_periods WHERE last_day < first_day
    UNION
    SELECT a.src_order, 'overlap' FROM sound a JOIN sound b USING (practice_code)
    WHERE a.src_order != b.src_order AND a.first_day <= b.last_day AND b.first_day <= a.last_day
    UNION
    SELECT a.src_order, 'gap' FROM sound a JOIN sound b USING (practice_code)
    WHERE b.first_day < a.first_day
    GROUP BY a.src_order
    HAVING bool_and(a.first_day - b.last_day > 1)
)
SELECT src_order, fault, practice_code FROM faults JOIN memberships USING (src_order)
