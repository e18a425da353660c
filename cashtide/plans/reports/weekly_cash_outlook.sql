WITH weekly AS (
    SELECT week, r.amount AS from_receivables, p.amount AS from_plan
    FROM {{receivables_forecast}} r FULL JOIN {{plan_cash_forecast}} p USING (week)
), weeks AS (
    SELECT unnest(generate_series(min(week), max(week)))::INT AS week FROM weekly
)
SELECT week, DATE '{{cutoff}}' + 7 * week - 6 AS week_start,
       coalesce(from_receivables, 0) AS receivables_amount, coalesce(from_plan, 0) AS plan_amount,
       receivables_amount + plan_amount AS total_amount, sum(total_amount) OVER (ORDER BY week) AS cumulative_amount
FROM weeks LEFT JOIN weekly USING (week)
