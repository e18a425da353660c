-- The open rows that are young enough to be forecast, keyed by account.
SELECT *, [company, cust_id] AS key, DATE '{{cutoff}}' AS as_of, (as_of - doc_date)::INT AS age_days
FROM {{clean_ledger}}
WHERE status = 'present' AND age_days <= 120
