WITH standard AS {{predict_open_invoices}}, to_predict AS (
    SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, pred_date AS standard_pred_date,
           [customer_name] AS key, DATE '{{cutoff}}' AS as_of
    FROM standard
)
SELECT * EXCLUDE (key, as_of, rung) FROM {{ladder_predictions grain=customer_name}}
