-- uses: counted_members
SELECT supplier,
       count(pcn_code) AS n_practices,
       count(DISTINCT pcn_code) AS n_pcns,
       count(*) FILTER (pcn_code IN (SELECT code FROM pcn_features)) AS n_with_feature,
       count(pcn_code) / nullif((SELECT count(*) FROM counted_members), 0) AS share
FROM (SELECT supplier FROM counted_members UNION VALUES ('EMIS'), ('TPP'))
LEFT JOIN counted_members USING (supplier)
GROUP BY supplier
