SELECT week, sum(amount) AS amount, min(pred_date) AS first_pred_date FROM {{plan_forecast_records}} GROUP BY week
