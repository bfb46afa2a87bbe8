-- uses: monthly_records
WITH counts AS (SELECT month_start, supplier, count(*) AS n FROM monthly_records GROUP BY ALL)
SELECT c.month_start, c.supplier, c.n AS n_practices,
       c.n / sum(c.n) OVER (PARTITION BY c.month_start) AS share,
       CASE WHEN c.month_start - INTERVAL 1 MONTH IN (SELECT month_start FROM counts)
            THEN c.n - coalesce(p.n, 0) END AS net_change
FROM counts c
LEFT JOIN counts p ON p.supplier = c.supplier AND p.month_start = c.month_start - INTERVAL 1 MONTH
