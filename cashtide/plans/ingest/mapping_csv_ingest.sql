SELECT file_name, line_no, value[1] AS bfc, value[2] AS sfc, value[3] AS billing_customer_id,
       value[4] AS unique_id, value[5] AS customer_name1, value[6] AS customer_name, value[7] AS ext_ref
FROM {{export_records}} WHERE feed = 'mapping' AND reason IS NULL
