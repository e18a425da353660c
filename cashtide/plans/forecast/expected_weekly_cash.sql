SELECT week, sum(p) AS expected_invoices, sum(amount * p) AS expected_amount,
       sqrt(sum(amount * amount * p * (1 - p))) AS stddev_amount
FROM {{payment_week_chances}} GROUP BY week
