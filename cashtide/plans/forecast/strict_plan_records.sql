SELECT * FROM {{plan_forecast_records}}
WHERE NOT regexp_matches(cust_id, 'TBD|NAN|NaN|0')
  AND invoice_date > (SELECT coalesce(max(doc_date), DATE '-infinity') FROM {{clean_ledger}})
