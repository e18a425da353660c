SELECT week, sum(amount) FILTER (pred_weekday = 'Monday') AS monday,
       sum(amount) FILTER (pred_weekday = 'Tuesday') AS tuesday,
       sum(amount) FILTER (pred_weekday = 'Wednesday') AS wednesday,
       sum(amount) FILTER (pred_weekday = 'Thursday') AS thursday,
       sum(amount) FILTER (pred_weekday = 'Friday') AS friday
FROM {{predict_open_invoices}} WHERE week IS NOT NULL GROUP BY week
