WITH credits AS (
    SELECT upper(company) AS company, upper(cust_id) AS cust_id, -sum(amount) AS credit
    FROM invoice_ledger WHERE status = 'present' AND amount < 0 GROUP BY ALL
), queued AS (
    SELECT *, sum(amount) OVER (PARTITION BY company, cust_id ORDER BY doc_date NULLS LAST, ref_nbr NULLS LAST, amount
                                ROWS UNBOUNDED PRECEDING) - amount AS ahead
    FROM {{clean_ledger}} WHERE status = 'present'
)
SELECT ref_nbr, company, cust_id, doc_date, amount,
       least(amount, greatest(coalesce(credit, 0) - ahead, 0))::DECIMAL(18, 2) AS credit_applied,
       (amount - credit_applied)::DECIMAL(18, 2) AS net_amount
FROM queued LEFT JOIN credits USING (company, cust_id)
