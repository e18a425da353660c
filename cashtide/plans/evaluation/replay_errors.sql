-- The errors of one setting of gap and lead at the cutoff of a quarter ago.
SELECT {{gap}} AS gap_days, {{lead}} AS lead_days, count(pred_date) AS predicted,
       count(pred_date - actual_date) AS scored, avg(pred_date - actual_date) AS mean_error,
       avg(abs(pred_date - actual_date)) AS mean_abs_error, avg((week = actual_week)::INT) AS week_hit_rate
FROM {{replayed_predictions cutoff=2024-04-28}}
