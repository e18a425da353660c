WITH runs AS (
    SELECT cust_id, collection_date, count(*) AS invoices,
           (collection_date - lag(collection_date) OVER (PARTITION BY cust_id ORDER BY collection_date))::INT AS gap
    FROM {{delay_history}} WHERE collection_date <= DATE '{{cutoff}}' AND cust_id <> 'Not Available'
    GROUP BY cust_id, collection_date
), rhythms AS (
    SELECT cust_id, quantile_disc(gap, 0.5) AS usual_gap_days FROM runs GROUP BY cust_id HAVING count(*) >= 4
)
SELECT cust_id, usual_gap_days, count(*) AS runs, avg(invoices) AS invoices_per_run,
       avg((abs(gap - usual_gap_days) <= 2)::INT) AS on_rhythm_share, max(collection_date) AS last_run_date,
       DATE '{{cutoff}}' + (usual_gap_days - (DATE '{{cutoff}}' - last_run_date) % usual_gap_days)::INT AS next_run_date
FROM runs JOIN rhythms USING (cust_id) GROUP BY cust_id, usual_gap_days
