SELECT bfc, sfc,
       coalesce(upper(COLUMNS(['billing_customer_id', 'unique_id', 'customer_name1', 'customer_name'])), 'NAN'),
       coalesce(upper(ext_ref), 'NAN') AS cust_id
FROM {{customer_mapping}}
