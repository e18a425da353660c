WITH monthly AS (
    SELECT company, cust_id, datediff('month', doc_date, DATE '{{cutoff}}') AS months_ago,
           sum(amount) AS billed, min(doc_day) AS first_day, max(doc_date) AS last_date
    FROM {{clean_ledger}} WHERE cust_id <> 'Not Available' AND months_ago BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT company, cust_id, max(last_date) AS last_doc_date, max(first_day) AS usually_billed_by,
       min(billed) AS least_monthly_amount, avg(billed) AS mean_monthly_amount
FROM monthly GROUP BY company, cust_id
HAVING list(months_ago ORDER BY months_ago) = [1, 2, 3, 4, 5, 6] AND usually_billed_by < day(DATE '{{cutoff}}')
