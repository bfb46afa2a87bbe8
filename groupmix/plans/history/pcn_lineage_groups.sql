WITH RECURSIVE links AS (
    SELECT DISTINCT a.pcn_code AS here, b.pcn_code AS there
    FROM memberships a JOIN memberships b USING (practice_code)
),
reach (pcn_code, reached) AS (
    SELECT pcn_code, pcn_code FROM memberships WHERE pcn_code IS NOT NULL
    UNION
    SELECT pcn_code, there FROM reach JOIN links ON here = reached
),
labels AS (SELECT pcn_code, min(reached) AS lineage FROM reach GROUP BY pcn_code),
sizes AS (
    SELECT lineage, count(DISTINCT pcn_code) AS n_pcns,
           count(DISTINCT practice_code) AS n_practices
    FROM labels JOIN memberships USING (pcn_code)
    GROUP BY lineage
)
SELECT pcn_code, lineage, n_pcns, n_practices FROM labels JOIN sizes USING (lineage)
