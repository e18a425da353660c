-- The customer counts that the sketches estimate.
SELECT coalesce(company, 'All companies') AS company, sunday::DATE AS as_of, count(*) AS invoices,
       count(DISTINCT cust_id) AS active_customers
FROM {{clean_ledger}}, generate_series(DATE '2023-01-01', DATE '{{cutoff}}', INTERVAL 7 DAY) AS weeks(sunday)
WHERE sunday::DATE - doc_date BETWEEN 0 AND 90 AND cust_id <> 'Not Available'
GROUP BY sunday, ROLLUP (company)
