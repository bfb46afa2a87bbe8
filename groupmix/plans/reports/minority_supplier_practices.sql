-- uses: counted_members
WITH tallies AS (
    SELECT pcn_code, supplier AS majority_supplier, count(*) AS n_majority,
           (sum(count(*)) OVER (PARTITION BY pcn_code))::BIGINT AS n_counted
    FROM counted_members
    GROUP BY pcn_code, supplier
)
SELECT practice_code, pcn_code, supplier, majority_supplier, n_majority, n_counted
FROM counted_members JOIN tallies USING (pcn_code)
WHERE n_majority > n_counted / 2 AND supplier != majority_supplier
