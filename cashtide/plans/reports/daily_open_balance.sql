WITH spans AS (
    SELECT company, doc_date, if(status = 'past', greatest(collection_date, doc_date), DATE 'infinity') AS closed_on,
           sum(amount) AS amount
    FROM {{traceable_rows}} GROUP BY ALL
), days AS (
    SELECT day::DATE AS day FROM generate_series(DATE '2023-01-01', DATE '{{cutoff}}', INTERVAL 1 DAY) AS span(day)
)
SELECT company, day AS balance_date, sum(if(doc_date = day, amount, 0)) AS invoiced,
       sum(if(closed_on = day, amount, 0)) AS collected,
       sum(if(doc_date <= day AND closed_on > day, amount, 0)) AS open_balance,
       90 * open_balance::DOUBLE / sum(amount) FILTER (day - doc_date BETWEEN 0 AND 89) AS days_sales_outstanding
FROM spans, days GROUP BY company, day
