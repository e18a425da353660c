-- The dated rows that are open, or paid on a known day.
SELECT * FROM {{clean_ledger}}
WHERE doc_date IS NOT NULL AND (status = 'present' OR status = 'past' AND collection_date IS NOT NULL)
