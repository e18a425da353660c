-- The delay statistics at one grain. The key is the list of that grain's key values.
WITH measured AS (
    SELECT CASE '{{grain}}'
               WHEN 'company' THEN [company]
               WHEN 'company_id' THEN [company_id]
               WHEN 'customer_name' THEN [customer_name]
               WHEN 'customer_name+cust_id' THEN [customer_name, cust_id]
               WHEN 'company+cust_id' THEN [company, cust_id]
           END AS key,
           dso_days AS value
    FROM {{delay_history}}
)
SELECT '{{grain}}' AS grain, * FROM {{profile_statistics}}
