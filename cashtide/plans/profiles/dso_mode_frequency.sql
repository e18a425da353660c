WITH counted AS (
    SELECT company, cust_id, dso_days, count(*) AS copies,
           max(count(*)) OVER (PARTITION BY company, cust_id) AS mode_frequency
    FROM {{delay_history}} WHERE dso_days IS NOT NULL
    GROUP BY company, cust_id, dso_days
)
SELECT company, cust_id, sum(copies)::BIGINT AS payments, mode_frequency,
       count(*) FILTER (copies = mode_frequency) AS tied_modes,
       min(dso_days) FILTER (copies = mode_frequency) AS mode_dso, mode_frequency / sum(copies) AS mode_share
FROM counted
GROUP BY company, cust_id, mode_frequency
