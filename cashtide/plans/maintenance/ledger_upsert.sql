WITH changes AS {{latest_changes}}, merged_rows AS (
    FROM invoice_ledger ANTI JOIN changes USING (ref_nbr)
    UNION ALL BY NAME
    FROM changes WHERE change_type = 'upsert'
)
SELECT ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent,
       CASE WHEN NOT isnan(COLUMNS('_serial')) THEN COLUMNS('_serial') END, amount, status,
       CASE WHEN NOT isnan(dso_days) THEN dso_days END AS dso_days, update_id AS last_update_id
FROM merged_rows
