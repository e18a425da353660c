SELECT week, sum(amount) AS amount FROM {{predict_open_invoices}} WHERE week IS NOT NULL GROUP BY week
