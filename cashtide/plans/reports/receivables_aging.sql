SELECT company, cust_id, count(*) AS invoices, sum(amount) AS open_amount,
       sum(if(age < 0, amount, 0)) AS future_dated, sum(if(age BETWEEN 0 AND 30, amount, 0)) AS age_0_30,
       sum(if(age BETWEEN 31 AND 60, amount, 0)) AS age_31_60, sum(if(age BETWEEN 61 AND 90, amount, 0)) AS age_61_90,
       sum(if(age BETWEEN 91 AND 120, amount, 0)) AS age_91_120, sum(if(age > 120, amount, 0)) AS age_over_120,
       sum(if(age IS NULL, amount, 0)) AS undated, sum(if(due_date < DATE '{{cutoff}}', amount, 0)) AS overdue_amount,
       row_number() OVER (PARTITION BY company ORDER BY sum(amount) DESC, cust_id) AS exposure_rank
FROM (SELECT *, DATE '{{cutoff}}' - doc_date AS age FROM {{clean_ledger}} WHERE status = 'present')
GROUP BY company, cust_id
