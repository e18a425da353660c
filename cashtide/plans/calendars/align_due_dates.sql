WITH unaligned AS (SELECT *, due_date AS day FROM {{clean_ledger}} WHERE status = 'present')
SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, due_date, aligned_date FROM {{aligned_dates}}
