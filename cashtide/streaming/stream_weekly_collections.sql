WITH upserts AS (
    FROM {{latest_changes}} WHERE change_type = 'upsert'
), cash AS (
    SELECT company, (floor((collection_date - DATE '{{cutoff}}' - 1) / 7) + 1)::INT AS week, amount AS collected
    FROM {{clean_ledger invoice_ledger=upserts}} WHERE status = 'past'
    UNION ALL BY NAME
    SELECT company, week, amount AS forecast FROM {{predict_open_invoices}}
)
SELECT company, week, count(collected) AS payments, coalesce(sum(collected), 0) AS collected_amount,
       coalesce(sum(forecast), 0) AS forecast_amount
FROM cash WHERE week IS NOT NULL GROUP BY ALL
