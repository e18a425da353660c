-- The days that the daily model forecasts, without its prediction.
SELECT company, day AS collection_date, count(*) FILTER (l.collection_date = day) AS actual_payments,
       sum(if(l.collection_date = day, amount, 0)) AS actual_amount
FROM {{clean_ledger}} l, (SELECT DATE '2024-06-03' + range::INT AS day FROM range(28))
WHERE status = 'past'
GROUP BY company, day
HAVING min(l.collection_date) <= DATE '2024-06-02'
