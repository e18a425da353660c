WITH flagged AS (
    SELECT amount, 'Not Available' IN (company, company_id, cust_id, customer_name) AS missing_key,
           regexp_matches(cust_id, '^ | $') OR regexp_matches(customer_name, '^ | $') AS padded_key,
           status IS NULL OR status NOT IN ('past', 'present') AS unknown_status,
           doc_date IS NULL AS no_doc_date, due_date IS NULL AS no_due_date, due_date < doc_date AS due_before_doc,
           status = 'present' AND collection_date IS NOT NULL AS open_with_collection_date,
           status = 'past' AND collection_date IS NULL AS paid_without_date,
           status = 'past' AND dso_days IS NULL AS paid_without_dso,
           status = 'past' AND collection_date < doc_date AS paid_before_doc,
           status = 'past' AND collection_date > DATE '{{cutoff}}' AS paid_after_cutoff,
           status = 'past' AND abs(dso_days - days_to_pay) >= 1 AS dso_mismatch
    FROM {{clean_ledger}}
    UNION ALL BY NAME SELECT amount, coalesce(amount, 0) <= 0 AS not_positive FROM invoice_ledger
    UNION ALL BY NAME SELECT false AS not_positive
)
SELECT fault, count(*) FILTER (found) AS row_count, coalesce(sum(amount) FILTER (found), 0) AS amount
FROM flagged UNPIVOT INCLUDE NULLS (found FOR fault IN (COLUMNS(* EXCLUDE amount)))
GROUP BY fault
