WITH to_predict AS {{open_invoices}}
SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, pred_date, week
FROM {{ladder_predictions lead=0 pull_near_cutoff=true}}
