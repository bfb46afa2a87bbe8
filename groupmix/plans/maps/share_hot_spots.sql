-- uses: network_shares, adjacency
WITH around AS (
    SELECT own.pcn_code, own.emis_proportion, count(other.emis_proportion) AS n_neighbours,
           avg(other.emis_proportion) AS neighbour_mean
    FROM network_shares own
    LEFT JOIN adjacency USING (pcn_code)
    LEFT JOIN network_shares other ON other.pcn_code = neighbour
    WHERE own.emis_proportion IS NOT NULL
    GROUP BY ALL
),
overall AS (
    SELECT avg(emis_proportion) AS m,
           if(count(DISTINCT emis_proportion) > 1, var_pop(emis_proportion), NULL) AS v
    FROM around
)
SELECT around.*, (emis_proportion - m) * (neighbour_mean - m) / v AS local_moran
FROM around, overall
