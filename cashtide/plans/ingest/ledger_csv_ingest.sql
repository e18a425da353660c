SELECT file_name, line_no, value[1] AS ref_nbr, value[2] AS company, value[3] AS company_id,
       value[4] AS cust_id, value[5] AS customer_name, value[6] AS bu_leader, value[7] AS collection_agent,
       try_cast(value[9] AS DOUBLE) AS doc_serial, try_cast(value[10] AS DOUBLE) AS due_serial,
       try_cast(value[11] AS DOUBLE) AS collection_serial, try_cast(value[12] AS DECIMAL(18, 2)) AS amount,
       value[8] AS status, try_cast(value[13] AS DOUBLE) AS dso_days
FROM {{export_records}} WHERE feed = 'ledger' AND reason IS NULL
