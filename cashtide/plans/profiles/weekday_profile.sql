WITH weekdays AS (
    SELECT customer_name, cust_id, collection_weekday, count(days_to_pay) AS weekday_count,
           coalesce(sum(days_to_pay), 0)::BIGINT AS days_sum, avg(days_to_pay) AS days_mean
    FROM {{clean_ledger}} WHERE status = 'past' AND collection_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(weekday_count) OVER payer)::BIGINT AS total_count,
       (sum(days_sum) OVER payer)::BIGINT AS total_days_sum,
       total_days_sum / nullif(total_count, 0) AS total_days_mean,
       weekday_count / nullif(total_count, 0) AS weekday_share,
       (row_number() OVER (payer ORDER BY weekday_count DESC, collection_weekday))::INT AS weekday_rank
FROM weekdays
WINDOW payer AS (PARTITION BY customer_name, cust_id)
