-- The receivables detail with what became of each invoice.
SELECT p.*,
       CASE WHEN change_type = 'delete' THEN 'voided' WHEN c.status = 'past' THEN 'paid' ELSE 'open' END AS outcome,
       CASE WHEN outcome = 'paid' AND isfinite(collection_serial) AND floor(collection_serial)
                 BETWEEN DATE '1678-01-01' - DATE '1899-12-30' AND DATE '2261-12-31' - DATE '1899-12-30'
            THEN floor((DATE '1899-12-30' + floor(collection_serial)::INT - DATE '{{cutoff}}' - 1) / 7)::INT + 1
       END AS actual_week
FROM {{predict_open_invoices}} p LEFT JOIN {{latest_changes}} c USING (ref_nbr)
