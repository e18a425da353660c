-- Both forecasts per week.
SELECT source, week, count(*) AS row_count, sum(amount) AS amount, min(pred_date) AS first_pred_date
FROM (
    SELECT 'ARAging' AS source, week, amount, pred_date FROM {{predict_open_invoices}} WHERE week IS NOT NULL
    UNION ALL
    SELECT 'Forecast', week, amount, pred_date FROM {{plan_forecast_records}}
)
GROUP BY ALL
