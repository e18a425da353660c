SELECT cust_id, upper(cust_id) AS match_id, latest_doc_date,
       avg(dso_days) FILTER (doc_date >= latest_doc_date - 90) AS mean_dso
FROM (
    SELECT *, max(doc_date) OVER (PARTITION BY cust_id) AS latest_doc_date
    FROM {{clean_ledger}} WHERE status = 'past'
)
GROUP BY ALL
