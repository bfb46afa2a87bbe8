-- uses: membership_periods
WITH steps AS (
    SELECT lag(pcn_code) OVER (PARTITION BY practice_code ORDER BY first_day, src_order)
               AS from_pcn,
           pcn_code AS to_pcn, practice_code, first_day
    FROM membership_periods
    WHERE practice_code IS NOT NULL AND pcn_code IS NOT NULL AND first_day IS NOT NULL
)
SELECT from_pcn, to_pcn, count(*) AS n_moves, count(DISTINCT practice_code) AS n_practices,
       min(first_day) AS first_move, max(first_day) AS last_move
FROM steps
WHERE from_pcn != to_pcn
GROUP BY ALL
