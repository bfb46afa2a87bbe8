-- uses: member_suppliers
WITH shares AS (
    SELECT sub_icb, supplier, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY sub_icb) AS share
    FROM member_suppliers
    WHERE supplier IS NOT NULL
    GROUP BY sub_icb, supplier
)
SELECT sub_icb, sum(n)::BIGINT AS n_practices, count(*) AS n_suppliers,
       first(supplier ORDER BY n DESC, supplier) AS top_supplier,
       max(share) AS top_share, sum(share * share) AS hhi
FROM shares
GROUP BY sub_icb
