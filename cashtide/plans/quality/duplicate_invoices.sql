SELECT company, cust_id, doc_date, amount, count(*) AS row_count, count(*) FILTER (status = 'present') AS open_rows,
       count(DISTINCT ref_nbr) AS distinct_refs, min(ref_nbr) AS first_ref,
       if(distinct_refs > 1, 'rekeyed', 'repeated') AS kind,
       amount::DECIMAL(38, 2) * least(open_rows, row_count - 1) AS excess_open_amount
FROM {{clean_ledger}} WHERE doc_date IS NOT NULL AND cust_id <> 'Not Available'
GROUP BY company, cust_id, doc_date, amount
HAVING count(*) > 1
