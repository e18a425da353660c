WITH with_history AS (
    SELECT company, cust_id, rung FROM {{candidate_delays}} WHERE rung = 1
), outcomes AS (
    SELECT company, amount, if(doc_date IS NULL, 'no_doc_date', 'too_old') AS outcome
    FROM {{clean_ledger}} WHERE status = 'present' AND (doc_date IS NULL OR DATE '{{cutoff}}' - doc_date > 120)
    UNION ALL
    SELECT company, amount,
           CASE WHEN rung IS NULL THEN 'no_history' WHEN pred_date IS NULL THEN 'outlived' ELSE 'predicted' END
    FROM {{predict_open_invoices}} LEFT JOIN with_history USING (company, cust_id)
)
SELECT company, outcome, count(*) AS invoices, sum(amount) AS amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY company) AS amount_share
FROM outcomes GROUP BY company, outcome
