-- Each open invoice, numbered, with the chance p of each week in which it may be paid.
WITH outcomes AS (
    SELECT invoice, i.amount, (floor((i.doc_date + floor(h.dso_days)::INT - as_of - 1) / 7) + 1)::INT AS week
    FROM (SELECT *, row_number() OVER () AS invoice FROM {{open_invoices}}) i
    JOIN {{delay_history}} h USING (company, cust_id)
)
SELECT invoice, amount::DOUBLE AS amount, week, count(*) / sum(count(*)) OVER (PARTITION BY invoice) AS p
FROM outcomes WHERE week > 0
GROUP BY invoice, amount, week
