SELECT invoice_date, amount, pred_date, customer_name, cust_id, bfc, sfc, billing_customer_id, unique_id,
       (pred_date - DATE '{{cutoff}}')::INT AS days_out, (floor((days_out - 1) / 7) + 1)::INT AS week
FROM {{plan_invoice_schedule}} WHERE invoice_date > DATE '{{cutoff}}' AND amount > 0
