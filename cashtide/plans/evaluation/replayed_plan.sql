-- The plan drawn up for one earlier cutoff, forecast from what was known then, beside the cash that came.
WITH replayed AS (
    SELECT * REPLACE (if(collection_date > DATE '{{cutoff}}', 'present', status) AS status)
    FROM {{traceable_rows}} WHERE doc_date <= DATE '{{cutoff}}'
), earlier_plan AS (
    FROM plan_history WHERE plan_cutoff = DATE '{{cutoff}}'
), records AS {{plan_forecast_records clean_ledger=replayed revenue_plan=earlier_plan}}, amounts AS (
    SELECT week, amount AS predicted, 0 AS actual, false AS is_unplanned FROM records
    UNION ALL
    SELECT (floor((collection_date - DATE '{{cutoff}}' - 1) / 7) + 1)::INT, 0, amount,
           cust_id NOT IN (SELECT cust_id FROM records WHERE cust_id IS NOT NULL)
    FROM {{clean_ledger}}
    WHERE status = 'past' AND collection_date IS NOT NULL
      AND doc_date > DATE '{{cutoff}}' AND datediff('month', DATE '{{cutoff}}', doc_date) < 4
)
SELECT DATE '{{cutoff}}' AS plan_cutoff, week, sum(predicted) AS predicted_amount, sum(actual) AS actual_amount,
       sum(if(is_unplanned, actual, 0)) AS unplanned_amount,
       DATE '{{cutoff}}' + 7 * week <= DATE '2024-07-28' AS week_elapsed
FROM amounts GROUP BY week
