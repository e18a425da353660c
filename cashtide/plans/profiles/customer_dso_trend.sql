WITH fits AS (
    SELECT company, cust_id, count(*) AS payments, avg(dso_days) AS mean_dso, count(DISTINCT doc_date) AS days,
           regr_slope(dso_days, (doc_date - DATE '{{cutoff}}') / 365) AS slope,
           regr_intercept(dso_days, (doc_date - DATE '{{cutoff}}') / 365) AS level
    FROM {{clean_ledger}} WHERE status = 'past' AND doc_date IS NOT NULL AND dso_days IS NOT NULL
    GROUP BY ALL
)
SELECT company, cust_id, payments, mean_dso,
       CASE WHEN days > 1 THEN if(abs(slope) < 1e-6, 0, slope) END AS days_per_year,
       CASE WHEN days > 1 THEN if(abs(level) < 1e-6, 0, level) END AS dso_at_cutoff
FROM fits
