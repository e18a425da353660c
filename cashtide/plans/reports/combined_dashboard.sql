FROM {{receivables_dashboard}}
UNION ALL
SELECT '', '', cust_id, customer_name, '', '', '', invoice_date, amount, pred_date, 'Forecast'
FROM {{plan_forecast_records}}
