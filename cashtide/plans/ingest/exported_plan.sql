-- The accepted plan records, still with a column per month.
SELECT file_name, line_no, value[1] AS bfc, value[2] AS sfc, value[3] AS billing_customer_id,
       value[4] AS unique_id, value[5] AS customer_name1,
       try_cast(value[6] AS DECIMAL(18, 2)) AS fcst_0, try_cast(value[7] AS DECIMAL(18, 2)) AS fcst_1,
       try_cast(value[8] AS DECIMAL(18, 2)) AS fcst_2, try_cast(value[9] AS DECIMAL(18, 2)) AS fcst_3
FROM {{export_records}} WHERE feed = 'plan' AND reason IS NULL
