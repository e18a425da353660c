WITH old_ledger AS {{ledger_upsert received_by=2024-07-28}}, new_ledger AS {{ledger_upsert received_by=2024-08-04}},
old_run AS (
    SELECT ref_nbr, sum(amount) AS amount, min(pred_date) AS pred_date
    FROM {{receivables_dashboard invoice_ledger=old_ledger}} GROUP BY ref_nbr
), new_run AS (
    SELECT ref_nbr, sum(amount) AS amount, min(pred_date) AS pred_date
    FROM {{receivables_dashboard invoice_ledger=new_ledger cutoff=2024-08-04}} GROUP BY ref_nbr
), still_open AS (
    SELECT DISTINCT ref_nbr FROM {{clean_ledger invoice_ledger=new_ledger}} WHERE status = 'present'
)
SELECT CASE WHEN coalesce(o.ref_nbr, n.ref_nbr) IS NULL THEN 'no_reference'
            WHEN o.ref_nbr IS NULL THEN 'added'
            WHEN s.ref_nbr IS NULL THEN 'closed'
            WHEN n.ref_nbr IS NULL THEN 'dropped'
            WHEN o.amount <> n.amount THEN 'amount_changed'
            WHEN n.pred_date > o.pred_date THEN 'later'
            WHEN n.pred_date < o.pred_date THEN 'earlier'
            ELSE 'same' END AS reason,
       count(*) AS documents, coalesce(sum(o.amount), 0) AS old_amount, coalesce(sum(n.amount), 0) AS new_amount
FROM old_run o
FULL JOIN new_run n ON o.ref_nbr IS NOT DISTINCT FROM n.ref_nbr
LEFT JOIN still_open s ON s.ref_nbr = o.ref_nbr
GROUP BY ALL
