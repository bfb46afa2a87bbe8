-- uses: counted_members
SELECT pcn_code,
       sum(if(list_size > 0 AND supplier = 'EMIS', list_size, 0))::BIGINT AS emis_patients,
       sum(if(list_size > 0 AND supplier = 'TPP', list_size, 0))::BIGINT AS tpp_patients,
       sum(if(list_size > 0, list_size, 0))::BIGINT - emis_patients - tpp_patients
           AS other_patients,
       count(*) FILTER (list_size IS NULL OR list_size <= 0) AS n_unsized,
       emis_patients / nullif(emis_patients + tpp_patients, 0) AS emis_proportion
FROM counted_members
GROUP BY pcn_code
