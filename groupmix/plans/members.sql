SELECT src_order, practice_code, pcn_code, sub_icb
FROM memberships
WHERE end_date IS NULL
QUALIFY count(*) OVER (PARTITION BY practice_code) = 1
