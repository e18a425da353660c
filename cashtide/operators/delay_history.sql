-- The payments from which delays are learned.
SELECT * FROM {{clean_ledger}} WHERE status = 'past' AND collection_date >= DATE '{{history_start}}'
