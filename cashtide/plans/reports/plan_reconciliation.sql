WITH scheduled AS (
    SELECT month_offset, sum(amount) AS everything,
           sum(amount) FILTER (invoice_date <= DATE '{{cutoff}}') AS early,
           sum(amount) FILTER (invoice_date > DATE '{{cutoff}}' AND amount < 0) AS below_zero,
           sum(amount) FILTER (invoice_date > DATE '{{cutoff}}' AND amount > 0) AS above_zero
    FROM {{plan_invoice_schedule}} GROUP BY month_offset
), months AS (
    SELECT unnest([0, 1, 2, 3]) AS month_offset,
           unnest((SELECT [sum(fcst_0), sum(fcst_1), sum(fcst_2), sum(fcst_3)] FROM revenue_plan)) AS in_plan,
           unnest((SELECT [sum(fcst_0), sum(fcst_1), sum(fcst_2), sum(fcst_3)]
                   FROM {{map_plan_customers}} WHERE contains(cust_id, 'TBD'))) AS undecided
)
SELECT month_offset, coalesce(in_plan, 0) AS planned,
       coalesce(everything, 0) + coalesce(undecided, 0) - planned AS multiplied,
       coalesce(undecided, 0) AS placeholder, coalesce(everything, 0) AS scheduled,
       coalesce(early, 0) AS before_cutoff, coalesce(below_zero, 0) AS negative, coalesce(above_zero, 0) AS forecast
FROM months LEFT JOIN scheduled USING (month_offset)
