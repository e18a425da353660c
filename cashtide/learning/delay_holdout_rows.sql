-- The rows that the delay model scores, without its prediction.
SELECT ref_nbr, company, cust_id, doc_date, amount, if(status = 'past', dso_days, NULL) AS actual_days
FROM {{clean_ledger}} WHERE doc_date >= DATE '2024-04-01'
