WITH invoiced AS (
    SELECT DISTINCT cust_id, doc_date FROM {{clean_ledger}} WHERE doc_date IS NOT NULL
), paid AS (
    SELECT cust_id, collection_date, dso_days FROM {{clean_ledger}} WHERE status = 'past' AND dso_days IS NOT NULL
)
SELECT i.cust_id, doc_date, max(collection_date) AS last_payment_date,
       count(*) FILTER (collection_date >= doc_date - 90) AS payments,
       avg(dso_days) FILTER (collection_date >= doc_date - 90) AS mean_dso,
       max(dso_days) FILTER (collection_date >= doc_date - 90) AS max_dso
FROM invoiced i LEFT JOIN paid p ON i.cust_id = p.cust_id AND collection_date < doc_date
GROUP BY ALL
