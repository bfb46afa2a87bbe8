-- uses: member_suppliers
SELECT * FROM member_suppliers WHERE pcn_code IS NOT NULL AND supplier IS NOT NULL
