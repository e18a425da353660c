SELECT cust_id, upper(cust_id) AS match_id, latest_doc_date,
       avg(doc_day) FILTER (doc_date >= latest_doc_date - 90) AS invoice_day
FROM (
    SELECT *, max(doc_date) OVER (PARTITION BY cust_id) AS latest_doc_date
    FROM {{clean_ledger}} WHERE doc_date < date_trunc('month', DATE '{{cutoff}}')
)
GROUP BY ALL
