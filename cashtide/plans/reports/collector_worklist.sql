SELECT agent AS collection_agent,
       (row_number() OVER (PARTITION BY agent ORDER BY sum(amount) DESC, cust_id))::INT AS call_rank,
       cust_id, count(*) AS invoices, sum(amount) AS overdue_amount,
       sum(if(pred_date IS NULL, amount, 0)) AS unpredicted_amount,
       min(due_date) AS oldest_due_date, min(pred_date) AS next_pred_date
FROM (SELECT *, coalesce(collection_agent, 'Not Available') AS agent FROM {{predict_open_invoices}})
WHERE due_date < DATE '{{cutoff}}'
GROUP BY agent, cust_id
QUALIFY call_rank <= 10
