WITH unaligned AS (
    SELECT *, due_date AS day FROM {{predict_open_invoices}}
), tried AS (
    SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, due_date, pred_date AS history_pred_date,
           [aligned_date + n FOR n IN [0, 14, 28] IF aligned_date + n > DATE '{{cutoff}}'][1] AS due_pred_date
    FROM {{aligned_dates}}
)
SELECT *, coalesce(history_pred_date, due_pred_date) AS pred_date,
       (floor((pred_date - DATE '{{cutoff}}' - 1) / 7) + 1)::INT AS week
FROM tried
