-- The update's id travels through cleaning in place of the document number.
WITH upserts AS (
    SELECT DISTINCT ON (update_id) * FROM ledger_updates WHERE change_type = 'upsert'
), numbered AS (
    SELECT * REPLACE (update_id AS ref_nbr) FROM upserts
), to_predict AS (
    SELECT update_id, u.ref_nbr, c.company, c.cust_id, c.customer_name, doc_date, c.amount,
           posted_at::DATE AS as_of, [c.company, c.cust_id] AS key
    FROM {{clean_ledger invoice_ledger=numbered}} c JOIN upserts u ON update_id = c.ref_nbr
    WHERE c.status = 'present' AND as_of - doc_date <= 120
)
SELECT * EXCLUDE (key, rung, week) FROM {{ladder_predictions}}
