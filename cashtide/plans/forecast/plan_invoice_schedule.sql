WITH with_habits AS (
    SELECT p.*, coalesce(mean_dso, 30) AS mean_dso, coalesce(invoice_day, 30) AS invoice_day,
           DATE '{{cutoff}}' AS cutoff
    FROM {{map_plan_customers}} p
    LEFT JOIN {{trailing_mean_dso}} delays ON delays.match_id = p.cust_id
    LEFT JOIN {{trailing_invoice_day}} days ON days.match_id = p.cust_id
    WHERE p.cust_id IS NULL OR NOT contains(p.cust_id, 'TBD')
), unaligned AS (
    SELECT *, (n + datediff('month', cutoff, DATE '{{plan_start}}'))::INT AS month_offset,
           [fcst_0, fcst_1, fcst_2, fcst_3][n + 1] AS amount,
           (make_date(year(cutoff), month(cutoff), least(floor(invoice_day)::INT, day(last_day(cutoff))))
            + to_months(month_offset))::DATE AS invoice_date,
           invoice_date + floor(round(mean_dso, 9))::INT AS expected_date,
           expected_date + CASE isodow(expected_date) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS day
    FROM with_habits, range(4) AS months(n)
    WHERE month_offset >= 0
)
SELECT bfc, sfc, billing_customer_id, unique_id, customer_name1, customer_name, cust_id, mean_dso, invoice_day,
       month_offset, amount, invoice_date, expected_date, aligned_date AS pred_date
FROM {{aligned_dates}}
