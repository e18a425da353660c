SELECT week AS pred_week, outcome, actual_week, count(*) AS invoices, sum(amount) AS amount
FROM {{invoice_outcomes}} GROUP BY ALL
