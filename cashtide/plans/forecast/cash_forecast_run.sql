SELECT 'receivables_dashboard' AS output_name, false AS stamped, count(*) AS row_count, sum(amount) AS amount_total
FROM {{receivables_dashboard}}
UNION ALL SELECT 'weekday_profile', false, count(*), NULL FROM {{weekday_profile}}
UNION ALL SELECT 'dso_company', false, count(*), NULL FROM {{grain_profiles grain=company}}
UNION ALL SELECT 'dso_company_id', false, count(*), NULL FROM {{grain_profiles grain=company_id}}
UNION ALL SELECT 'dso_customer_name', false, count(*), NULL FROM {{grain_profiles grain=customer_name}}
UNION ALL SELECT 'dso_customer_name+cust_id', false, count(*), NULL FROM {{grain_profiles grain=customer_name+cust_id}}
UNION ALL SELECT 'dso_company+cust_id', false, count(*), NULL FROM {{grain_profiles grain=company+cust_id}}
UNION ALL SELECT 'predict_open_invoices', true, count(*), sum(amount) FROM {{predict_open_invoices}}
UNION ALL SELECT 'receivables_forecast', true, count(*), sum(amount) FROM {{receivables_forecast}}
UNION ALL SELECT 'trailing_mean_dso', true, count(*), NULL FROM {{trailing_mean_dso}}
UNION ALL SELECT 'trailing_invoice_day', true, count(*), NULL FROM {{trailing_invoice_day}}
UNION ALL SELECT 'plan_invoice_schedule', true, count(*), sum(amount) FROM {{plan_invoice_schedule}}
UNION ALL SELECT 'plan_forecast_records', true, count(*), sum(amount) FROM {{plan_forecast_records}}
UNION ALL SELECT 'plan_cash_forecast', true, count(*), sum(amount) FROM {{plan_cash_forecast}}
