SELECT file_name, line_no, n::INT AS month_offset, make_date(2024, 7 + n, 1) AS plan_month,
       bfc, sfc, billing_customer_id, unique_id, customer_name1,
       [fcst_0, fcst_1, fcst_2, fcst_3][n + 1] AS amount
FROM {{exported_plan}}, range(4) AS months(n)
