-- The values whose percentiles are approximated, in full and in order.
SELECT company, period, metric, list(value ORDER BY value)
FROM (
    SELECT company, unnest([strftime(collection_date, '%Y-%m'), 'all']) AS period, dso_days, amount::DOUBLE AS amount
    FROM {{clean_ledger}} WHERE status = 'past' AND collection_date IS NOT NULL
) UNPIVOT (value FOR metric IN (dso_days, amount))
GROUP BY ALL
