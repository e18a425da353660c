WITH to_predict AS {{open_invoices}}
SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, rung, pred_date, week
FROM {{ladder_predictions extra_rungs=9}}
