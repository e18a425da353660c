WITH merged AS {{ledger_upsert}}, planned AS (
    SELECT cust_id, make_date(2024, 7 + n, 1) AS plan_month, sum([fcst_0, fcst_1][n + 1]) AS amount
    FROM {{map_plan_customers}}, range(2) AS months(n)
    WHERE cust_id <> 'NAN' AND NOT contains(cust_id, 'TBD') AND [fcst_0, fcst_1][n + 1] > 0
    GROUP BY ALL
), invoiced AS (
    SELECT cust_id, make_date(2024, doc_month, 1) AS plan_month, sum(amount) AS amount
    FROM {{clean_ledger invoice_ledger=merged}} WHERE doc_year = 2024 AND doc_month IN (7, 8)
    GROUP BY ALL
)
SELECT cust_id, plan_month, coalesce(p.amount, 0) AS planned_amount, coalesce(i.amount, 0) AS invoiced_amount,
       invoiced_amount - planned_amount AS difference, invoiced_amount / p.amount AS attainment
FROM planned p FULL JOIN invoiced i USING (cust_id, plan_month)
