-- The open invoices of an earlier cutoff, predicted from what was known then, with their actual date.
WITH replayed AS (
    SELECT * REPLACE (if(collection_date > DATE '{{cutoff}}', 'present', status) AS status),
           CASE WHEN status = 'past' AND collection_date > DATE '{{cutoff}}' THEN collection_date END AS actual_date
    FROM {{traceable_rows}} WHERE doc_date <= DATE '{{cutoff}}'
), to_predict AS {{open_invoices clean_ledger=replayed}}
SELECT as_of AS cutoff, amount, pred_date, week, actual_date,
       (floor((actual_date - as_of - 1) / 7) + 1)::INT AS actual_week
FROM {{ladder_predictions clean_ledger=replayed}}
