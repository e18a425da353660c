-- One step of aligned_dates: each unsettled day goes forward to its payer's next favourite weekday.
SELECT customer_name, cust_id, day, untried[2:] AS untried,
       coalesce(adjusted_date, target + CASE isodow(target) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END, t.reached)
           AS reached,
       target IS NULL OR coalesce(adjusted_date = target, isodow(target) < 6) AS settled
FROM (
    SELECT *, CASE WHEN NOT settled THEN reached + ((untried[1] - isodow(reached) + 7) % 7)::INT END AS target
    FROM {{tries}}
) t LEFT JOIN moves ON calendar_date = target
