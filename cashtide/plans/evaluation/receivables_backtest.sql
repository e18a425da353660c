WITH replays AS (
    FROM {{replayed_predictions cutoff=2024-03-03}}
    UNION ALL FROM {{replayed_predictions cutoff=2024-03-31}}
    UNION ALL FROM {{replayed_predictions cutoff=2024-04-28}}
    UNION ALL FROM {{replayed_predictions cutoff=2024-05-26}}
), placed AS (
    SELECT *, unnest(list_distinct([week, actual_week])) AS shown FROM replays
)
SELECT cutoff, shown AS week, sum(if(week = shown, amount, 0)) AS predicted_amount,
       sum(if(actual_week = shown, amount, 0)) AS actual_amount, sum(if(week = actual_week, amount, 0)) AS hit_amount
FROM placed GROUP BY cutoff, shown
