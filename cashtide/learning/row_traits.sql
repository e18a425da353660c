-- The rows that get an anomaly score, without their scores.
SELECT ref_nbr, company, cust_id, status, doc_date, amount, terms_days,
       if(status = 'past', coalesce(dso_days, days_to_pay), NULL) AS delay_days,
       if(status = 'past', collection_weekday, NULL) AS collection_weekday
FROM {{clean_ledger}}
