SELECT company, company_id, cust_id, customer_name, bu_leader, collection_agent, ref_nbr, doc_date, amount,
       pred_date, 'ARAging' AS type
FROM {{predict_open_invoices}} WHERE pred_date IS NOT NULL
