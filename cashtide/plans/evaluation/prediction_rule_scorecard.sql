WITH predictions AS (
    SELECT rule, ref_nbr, amount, floor((pred_date - DATE '{{cutoff}}' - 1) / 7) + 1 AS week
    FROM (
        SELECT 'standard' AS rule, ref_nbr, amount, pred_date FROM {{predict_open_invoices}}
        UNION ALL SELECT 'due_date_fallback', ref_nbr, amount, pred_date FROM {{due_date_fallback}}
        UNION ALL SELECT 'extended_ladder', ref_nbr, amount, pred_date FROM {{extended_candidates_prediction}}
        UNION ALL SELECT 'near_cutoff', ref_nbr, amount, pred_date FROM {{near_cutoff_prediction}}
        UNION ALL SELECT 'mean_delay', ref_nbr, amount, pred_date FROM {{following_business_day}}
    )
), scored AS {{invoice_outcomes predict_open_invoices=predictions}}, weekly AS (
    SELECT rule, sum(if(week = n, amount, 0)) AS predicted, sum(if(actual_week = n, amount, 0)) AS actual
    FROM scored, range(1, 9) AS weeks(n) GROUP BY rule, n
), errors AS (
    SELECT rule, sum(abs(predicted - actual)) / nullif(sum(actual), 0) AS weekly_cash_error FROM weekly GROUP BY rule
)
SELECT rule, count(week) AS dated_invoices, sum(if(week IS NULL, 0, amount)) AS dated_amount,
       sum(if(week IS NULL, amount, 0)) AS undated_amount, count(week - actual_week) AS scored_invoices,
       avg(abs(week - actual_week)) AS mean_weeks_off, avg((week = actual_week)::INT) AS week_hit_rate,
       weekly_cash_error
FROM scored JOIN errors USING (rule) GROUP BY rule, weekly_cash_error
