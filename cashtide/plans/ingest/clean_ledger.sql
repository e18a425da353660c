WITH floored AS (
    SELECT * EXCLUDE (doc_serial, due_serial, collection_serial),
           CASE WHEN isfinite(COLUMNS('(.*)_serial')) AND floor(COLUMNS('(.*)_serial'))
                     BETWEEN DATE '1678-01-01' - DATE '1899-12-30' AND DATE '2261-12-31' - DATE '1899-12-30'
                THEN DATE '1899-12-30' + floor(COLUMNS('(.*)_serial'))::INT END AS "\1_date"
    FROM {{invoice_ledger}} WHERE amount > 0
)
SELECT ref_nbr, coalesce(upper(COLUMNS(['company', 'company_id', 'cust_id', 'customer_name'])), 'Not Available'),
       upper(bu_leader) AS bu_leader, upper(collection_agent) AS collection_agent, amount, status,
       CASE WHEN isfinite(dso_days) AND abs(dso_days) <= 100000 THEN dso_days END AS dso_days,
       doc_date, day(doc_date)::INT AS doc_day, month(doc_date)::INT AS doc_month,
       year(doc_date)::INT AS doc_year, dayname(doc_date) AS doc_weekday,
       due_date, day(due_date)::INT AS due_day, month(due_date)::INT AS due_month,
       year(due_date)::INT AS due_year, dayname(due_date) AS due_weekday,
       collection_date, day(collection_date)::INT AS collection_day, month(collection_date)::INT AS collection_month,
       year(collection_date)::INT AS collection_year, dayname(collection_date) AS collection_weekday,
       (due_date - doc_date)::INT AS terms_days, (collection_date - doc_date)::INT AS days_to_pay
FROM floored
