WITH snapshots AS (
    SELECT ref_nbr, company, company_id, cust_id, customer_name, bu_leader, collection_agent,
           CASE WHEN NOT isnan(COLUMNS('_serial')) THEN COLUMNS('_serial') + 0 END, amount, status,
           CASE WHEN NOT isnan(dso_days) THEN dso_days + 0 END AS dso_days, is_new
    FROM (SELECT *, false AS is_new FROM invoice_ledger
          UNION ALL BY NAME SELECT *, true AS is_new FROM {{ledger_upsert}})
), listed AS (
    SELECT ref_nbr, amount, is_new,
           [company, company_id, cust_id, customer_name, bu_leader, collection_agent, doc_serial::TEXT,
            due_serial::TEXT, collection_serial::TEXT, amount::TEXT, status, dso_days::TEXT] AS fields
    FROM snapshots
), differing AS (
    SELECT DISTINCT ref_nbr FROM listed GROUP BY ref_nbr, fields HAVING sum(if(is_new, 1, -1)) != 0
), one_sided AS (
    SELECT DISTINCT ref_nbr, place FROM listed, range(1, 13) AS places(place)
    GROUP BY ref_nbr, place, fields[place] HAVING min(is_new) = max(is_new)
), explained AS (
    SELECT ref_nbr, string_agg(['company', 'company_id', 'cust_id', 'customer_name', 'bu_leader', 'collection_agent',
                                'doc_serial', 'due_serial', 'collection_serial', 'amount', 'status', 'dso_days'][place],
                               ',' ORDER BY place) AS names
    FROM one_sided GROUP BY ref_nbr
), documents AS (
    SELECT ref_nbr, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           coalesce(sum(amount) FILTER (NOT is_new), 0) AS old_amount,
           coalesce(sum(amount) FILTER (is_new), 0) AS new_amount
    FROM listed GROUP BY ref_nbr
)
SELECT d.ref_nbr, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_rows, new_rows, old_amount, new_amount,
       CASE WHEN change = 'changed' THEN coalesce(names, '') END AS changed_columns
FROM documents d
JOIN differing ON differing.ref_nbr IS NOT DISTINCT FROM d.ref_nbr
LEFT JOIN explained ON explained.ref_nbr IS NOT DISTINCT FROM d.ref_nbr
