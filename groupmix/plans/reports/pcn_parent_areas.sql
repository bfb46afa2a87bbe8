-- uses: members, parent_areas
SELECT pcn_code, p.sub_icb, icb_code, region_code,
       count(*) AS n_members,
       count(DISTINCT m.sub_icb) AS n_areas,
       count(m.sub_icb) FILTER (m.sub_icb IS DISTINCT FROM p.sub_icb) AS n_elsewhere
FROM members m
JOIN parent_areas p USING (pcn_code)
LEFT JOIN areas ON areas.sub_icb = p.sub_icb
GROUP BY ALL
