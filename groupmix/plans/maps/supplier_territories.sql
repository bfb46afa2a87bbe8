-- uses: network_shares, adjacency
WITH RECURSIVE leaders AS (
    SELECT pcn_code, if(n_emis > n_tpp, 'EMIS', 'TPP') AS leader
    FROM network_shares
    WHERE n_emis != n_tpp
),
reach (pcn_code, leader, reached) AS (
    SELECT pcn_code, leader, pcn_code FROM leaders
    UNION
    SELECT reach.pcn_code, reach.leader, neighbour
    FROM reach
    JOIN adjacency ON adjacency.pcn_code = reached
    JOIN leaders ON leaders.pcn_code = neighbour AND leaders.leader = reach.leader
)
SELECT pcn_code, leader, min(reached) AS territory, count(*) AS n_pcns FROM reach GROUP BY ALL
