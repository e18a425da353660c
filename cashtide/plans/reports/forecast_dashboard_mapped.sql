SELECT company, company_id, r.cust_id, r.customer_name, bu_leader, collection_agent, '' AS ref_nbr,
       invoice_date AS doc_date, amount, pred_date, 'Forecast' AS type
FROM {{plan_forecast_records}} r
LEFT JOIN org_mapping o
    ON r.customer_name IS NOT DISTINCT FROM o.customer_name AND r.cust_id IS NOT DISTINCT FROM o.cust_id
