WITH balances AS (
    SELECT company, cust_id, day, sum(amount) AS balance
    FROM {{traceable_rows}}, (SELECT DATE '{{cutoff}}' - range::INT AS day FROM range(366))
    WHERE doc_date <= day AND (status = 'present' OR collection_date > day)
    GROUP BY ALL
)
SELECT company, cust_id, max(balance) AS peak_balance, first(day ORDER BY balance DESC, day) AS peak_date,
       sum(if(day = DATE '{{cutoff}}', balance, 0)) AS current_balance, current_balance / peak_balance AS share_of_peak
FROM balances GROUP BY company, cust_id
