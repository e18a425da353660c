WITH loaded AS (
    SELECT * REPLACE (file_name AS ref_nbr) FROM {{ledger_csv_ingest}}
)
SELECT ref_nbr AS file_name, company, count(*) AS row_count, sum(if(status = 'past', amount, 0)) AS paid_amount,
       sum(if(status = 'present', amount, 0)) AS open_amount, max(doc_date) AS last_doc_date
FROM {{clean_ledger invoice_ledger=loaded}} GROUP BY ALL
