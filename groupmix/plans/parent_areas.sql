-- uses: members
SELECT pcn_code, sub_icb
FROM members
WHERE pcn_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pcn_code ORDER BY src_order) = 1
