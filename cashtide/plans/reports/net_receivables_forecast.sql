WITH credits AS (
    SELECT upper(company) AS company, upper(cust_id) AS cust_id, -sum(amount) AS credit
    FROM invoice_ledger WHERE status = 'present' AND amount < 0 GROUP BY ALL
), netted AS (
    SELECT *, least(amount, greatest(coalesce(credit, 0) + amount - sum(amount) OVER turns, 0)) AS covered
    FROM {{clean_ledger}} LEFT JOIN credits USING (company, cust_id) WHERE status = 'present'
    WINDOW turns AS (PARTITION BY company, cust_id
                     ORDER BY doc_date NULLS LAST, ref_nbr NULLS LAST, amount, customer_name ROWS UNBOUNDED PRECEDING)
), to_predict AS {{open_invoices clean_ledger=netted}}
SELECT week, sum(amount) AS amount, sum(covered) AS credit_applied, sum(amount - covered) AS net_amount
FROM {{ladder_predictions}} WHERE week IS NOT NULL GROUP BY week
