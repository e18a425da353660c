WITH invoices AS (
    SELECT company, date_trunc('month', doc_date)::DATE AS invoice_month, amount,
           CASE WHEN status = 'past' AND collection_date <= DATE '{{cutoff}}'
                THEN greatest(0, datediff('month', doc_date, collection_date)) END AS paid_after,
           unnest(range(datediff('month', doc_date, DATE '{{cutoff}}') + 1))::INT AS months_after
    FROM {{traceable_rows}} WHERE doc_date <= DATE '{{cutoff}}'
)
SELECT company, invoice_month, months_after, sum(amount) AS cohort_amount,
       sum(if(paid_after = months_after, amount, 0)) AS collected_amount,
       sum(if(paid_after <= months_after, amount, 0)) / sum(amount) AS cumulative_share
FROM invoices GROUP BY ALL
