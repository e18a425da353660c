WITH predicted AS (
    SELECT company, cust_id, week, amount FROM {{predict_open_invoices}} WHERE week IS NOT NULL
), largest AS (
    SELECT company, cust_id, 4 AS weeks_late FROM predicted WHERE cust_id <> 'Not Available' GROUP BY company, cust_id
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY sum(amount) DESC, cust_id) <= 5
), stressed AS (
    SELECT company, week AS on_time, week + coalesce(weeks_late, 0) AS late, amount
    FROM predicted LEFT JOIN largest USING (company, cust_id)
), weeks AS (
    SELECT company, unnest(generate_series(min(on_time), max(late)))::INT AS week FROM stressed GROUP BY company
)
SELECT company, week, sum(if(on_time = week, amount, 0)) AS forecast_amount,
       sum(if(late = week, amount, 0)) AS stressed_amount,
       sum(if(on_time <= week AND late > week, amount, 0)) AS cumulative_shortfall
FROM weeks JOIN stressed USING (company) GROUP BY ALL
