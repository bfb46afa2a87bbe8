-- uses: pcn_supplier_counts
SELECT pcn_code, n_emis, n_tpp,
       n_emis / nullif(n_emis + n_tpp, 0) AS emis_proportion,
       if(emis_proportion = 1, 255, floor(256 * emis_proportion))::INTEGER AS color_index
FROM pcn_supplier_counts
