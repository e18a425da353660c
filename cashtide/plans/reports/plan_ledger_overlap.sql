WITH planned AS (
    SELECT cust_id, sum(amount) AS still_planned FROM {{plan_forecast_records}}
    WHERE last_day(invoice_date) = last_day(DATE '{{cutoff}}') GROUP BY cust_id
), invoiced AS (
    SELECT cust_id, sum(amount) AS already_invoiced FROM {{clean_ledger}}
    WHERE last_day(doc_date) = last_day(DATE '{{cutoff}}') GROUP BY cust_id
)
SELECT *, least(still_planned, already_invoiced) AS overlap FROM planned JOIN invoiced USING (cust_id)
