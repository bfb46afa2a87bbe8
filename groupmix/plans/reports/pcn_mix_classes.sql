-- uses: pcn_supplier_counts
SELECT sub_icb,
       count(*) AS n_pcns,
       count(*) FILTER (n_emis > 0 AND n_tpp = 0) AS n_emis_only,
       count(*) FILTER (n_emis = 0 AND n_tpp > 0) AS n_tpp_only,
       count(*) FILTER (n_emis * n_tpp > 0) AS n_both,
       count(*) FILTER (n_emis + n_tpp = 0) AS n_neither
FROM pcn_supplier_counts
GROUP BY sub_icb
