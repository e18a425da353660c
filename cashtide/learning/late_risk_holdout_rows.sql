-- The rows that the late risk model scores, without its prediction.
SELECT ref_nbr, company, cust_id, doc_date, due_date, amount,
       if(due_date + 14 <= DATE '{{cutoff}}', status = 'present' OR collection_date > due_date + 14, NULL) AS was_late
FROM {{traceable_rows}} WHERE doc_date >= DATE '2024-04-01' AND due_date IS NOT NULL
