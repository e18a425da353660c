-- What the delay model has to beat: one median for every invoice.
SELECT median(dso_days) FROM {{clean_ledger}}
WHERE status = 'past' AND doc_date < DATE '2024-04-01' AND collection_date < DATE '2024-04-01'
