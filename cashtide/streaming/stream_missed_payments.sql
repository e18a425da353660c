WITH postings AS {{valid_updates}}
SELECT w.update_id, w.ref_nbr, w.company, w.cust_id, w.amount, pred_date, pred_date + 8 AS alert_date
FROM {{stream_predict_new_invoices}} w JOIN postings own USING (update_id)
WHERE pred_date + 8 <= (SELECT max(posted_at) FROM ledger_updates)
  AND NOT EXISTS (
      FROM postings later
      WHERE later.ref_nbr = w.ref_nbr AND later.posted_at < pred_date + 8
        AND (later.posted_at, later.update_id) > (own.posted_at, own.update_id)
  )
