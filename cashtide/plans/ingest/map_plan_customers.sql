SELECT p.*, m.customer_name, m.cust_id, m.cust_id IS NOT NULL AS mapped
FROM {{normalised_plan}} p
LEFT JOIN {{normalised_mapping}} m
    ON p.bfc IS NOT DISTINCT FROM m.bfc AND p.sfc IS NOT DISTINCT FROM m.sfc
   AND p.billing_customer_id = m.billing_customer_id AND p.unique_id = m.unique_id
   AND p.customer_name1 = m.customer_name1
