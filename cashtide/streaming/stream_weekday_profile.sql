WITH last_payments AS (
    SELECT customer_name, cust_id, max(collection_date) AS last_payment_date
    FROM {{clean_ledger}} WHERE status = 'past' GROUP BY ALL
)
SELECT customer_name, cust_id, total_count AS payments,
       string_agg(collection_weekday, ',' ORDER BY weekday_rank) AS ranked_weekdays,
       max(weekday_share) AS top_share, last_payment_date
FROM {{weekday_profile}} JOIN last_payments USING (customer_name, cust_id) GROUP BY ALL
