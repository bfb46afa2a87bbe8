SELECT practice_code, count(*) AS n_rows, count(DISTINCT pcn_code) AS n_pcns,
       min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM memberships
WHERE end_date IS NULL
GROUP BY practice_code
HAVING count(*) > 1
