-- The sixteen statistics and both quartiles per key of the relation measured(key, value).
WITH modes AS (
    SELECT key, first(value ORDER BY copies DESC, value) AS mode
    FROM (SELECT key, value, count(*) AS copies FROM measured WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY key
)
SELECT key, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS stddev, var_samp(value) AS variance, count(value) AS count,
       min(value) AS min, max(value) AS max, any_value(mode) AS mode,
       quantile_cont(value, 0.3) AS p30, quantile_cont(value, 0.6) AS p60,
       quantile_cont(value, 0.7) AS p70, quantile_cont(value, 0.8) AS p80,
       quantile_cont(value, 0.9) AS p90, max(value) AS p100,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, max(value) - min(value) AS "range",
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
FROM measured LEFT JOIN modes USING (key)
GROUP BY key
