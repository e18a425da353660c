WITH delayed AS (
    SELECT *, round_even(round(mean, 9), 0)::INT AS delay_days, doc_date + delay_days AS day
    FROM {{open_invoices}} LEFT JOIN {{grain_profiles}} USING (key)
)
SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, delay_days,
       coalesce(following_date, day + CASE isodow(day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END) AS pred_date,
       dayname(pred_date) AS pred_weekday
FROM delayed LEFT JOIN {{business_days}} ON calendar_date = day
