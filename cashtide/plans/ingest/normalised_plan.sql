SELECT bfc, sfc, coalesce(upper(billing_customer_id), 'NAN') AS billing_customer_id,
       coalesce(upper(unique_id), 'NAN') AS unique_id, upper(customer_name1) AS customer_name1,
       fcst_0, fcst_1, fcst_2, fcst_3
FROM {{revenue_plan}}
