-- The rows that the payment week model scores, without its prediction.
SELECT ref_nbr, company, cust_id, doc_date, amount, if(actual_week <= 4, greatest(actual_week, 1), 5) AS actual_class
FROM {{invoice_outcomes}}
