WITH durations AS (
    SELECT company, status = 'past' AND collection_date <= DATE '{{cutoff}}' AS is_payment,
           if(is_payment, greatest(days_to_pay, 0), DATE '{{cutoff}}' - doc_date)::INT AS age_days
    FROM {{traceable_rows}} WHERE doc_date <= DATE '{{cutoff}}'
), counted AS (
    SELECT company, age_days, (sum(count(*)) OVER (PARTITION BY company ORDER BY age_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (is_payment) AS payments, count(*) FILTER (NOT is_payment) AS censored
    FROM durations GROUP BY company, age_days
)
SELECT *, product(1 - payments / at_risk) OVER (PARTITION BY company ORDER BY age_days) AS unpaid_share FROM counted
