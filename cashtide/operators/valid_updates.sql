-- Each update that names a document and a known kind of change, once.
SELECT DISTINCT ON (update_id) * FROM ledger_updates
WHERE ref_nbr IS NOT NULL AND change_type IN ('upsert', 'delete') AND received_at::DATE <= DATE '{{received_by}}'
