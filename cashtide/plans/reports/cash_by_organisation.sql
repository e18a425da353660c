WITH placed AS (
    SELECT coalesce(upper(COLUMNS(['company', 'bu_leader', 'collection_agent'])), 'NOT AVAILABLE'),
           (floor((pred_date - DATE '{{cutoff}}' - 1) / 7) + 1)::INT AS week, cust_id, amount, type
    FROM (FROM {{receivables_dashboard}} UNION ALL FROM {{forecast_dashboard_mapped}})
)
SELECT (3 - bit_count(grouping(company, bu_leader, collection_agent)))::INT AS depth,
       company, bu_leader, collection_agent, week,
       coalesce(sum(amount) FILTER (type = 'ARAging'), 0) AS receivables_amount,
       coalesce(sum(amount) FILTER (type = 'Forecast'), 0) AS plan_amount, count(DISTINCT cust_id) AS customers
FROM placed GROUP BY week, ROLLUP (company, bu_leader, collection_agent)
