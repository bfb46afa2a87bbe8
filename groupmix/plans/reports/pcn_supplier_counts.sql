-- uses: counted_members, parent_areas
SELECT pcn_code,
       count(*) FILTER (supplier = 'EMIS') AS n_emis,
       count(*) FILTER (supplier = 'TPP') AS n_tpp,
       count(*) FILTER (supplier = 'Unknown') AS n_unknown,
       count(*) FILTER (supplier NOT IN ('EMIS', 'TPP', 'Unknown')) AS n_other,
       parent_areas.sub_icb
FROM counted_members JOIN parent_areas USING (pcn_code)
GROUP BY ALL
