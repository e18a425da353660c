WITH to_predict AS {{open_invoices}}
SELECT ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_date, due_date,
       amount, age_days, pred_date, pred_date IS NULL AS no_history_pred, dayname(pred_date) AS pred_weekday,
       (pred_date - as_of)::INT AS days_out, week
FROM {{ladder_predictions}}
