-- uses: monthly_records
WITH shares AS (
    SELECT sub_icb, year(month_start) * 12 + month(month_start) AS month_no,
           count(*) FILTER (supplier = 'EMIS') / count(*) AS share
    FROM monthly_records
    WHERE sub_icb IS NOT NULL AND supplier IN ('EMIS', 'TPP')
    GROUP BY ALL
),
fits AS (
    SELECT sub_icb, count(*) AS n_months, arg_max(share, month_no) AS latest_share,
           avg(share) AS mean_share,
           covar_pop(share, month_no) / nullif(var_pop(month_no), 0) AS slope
    FROM shares
    GROUP BY sub_icb
)
SELECT * REPLACE (if(abs(slope) < 1e-12, 0, slope) AS slope) FROM fits
