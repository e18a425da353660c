WITH merged AS {{ledger_upsert}}
SELECT company, cust_id, count(*) AS open_invoices, sum(amount) AS open_amount, min(doc_date) AS oldest_doc_date
FROM {{clean_ledger invoice_ledger=merged}} WHERE status = 'present' GROUP BY ALL
