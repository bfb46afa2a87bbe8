-- uses: monthly_records
WITH RECURSIVE kinds (kind) AS (VALUES ('EMIS'), ('TPP'), ('other')),
panel AS (
    SELECT practice_code, month_start, if(supplier IN ('EMIS', 'TPP'), supplier, 'other') AS kind
    FROM monthly_records
),
observed AS (
    SELECT a.kind, b.kind AS next_kind, count(*) / sum(count(*)) OVER (PARTITION BY a.kind) AS rate
    FROM panel a JOIN panel b
        ON a.practice_code = b.practice_code AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY a.kind, b.kind
),
rates AS (FROM observed UNION ALL SELECT kind, kind, 1 FROM kinds ANTI JOIN observed USING (kind)),
latest AS (SELECT kind FROM panel QUALIFY month_start = max(month_start) OVER ()),
projected (months_ahead, supplier_group, share) AS (
    SELECT 0, kinds.kind, avg((latest.kind = kinds.kind)::INTEGER)
    FROM kinds, latest
    GROUP BY kinds.kind
    UNION ALL
    SELECT months_ahead + 1, kinds.kind, sum(if(next_kind = kinds.kind, share * rate, 0))
    FROM projected JOIN rates ON rates.kind = supplier_group, kinds
    WHERE months_ahead < 36
    GROUP BY months_ahead, kinds.kind
)
SELECT * FROM projected
