WITH RECURSIVE rates AS {{aging_roll_rates}}, chain AS (
    SELECT company, 0 AS months_ahead,
           ['current', '1-30', '31-60', '61-90', '91+'][
               least(4, greatest(0, ceil((DATE '{{cutoff}}' - due_date) / 30)))::INT + 1] AS band,
           sum(amount)::DOUBLE AS money, 0::DOUBLE AS moved
    FROM {{clean_ledger}} WHERE status = 'present' AND due_date IS NOT NULL AND doc_date <= DATE '{{cutoff}}'
    GROUP BY ALL
    UNION ALL
    SELECT c.company, months_ahead + 1, coalesce(to_band, band),
           sum(money * coalesce(roll_rate, 1)), sum(money * coalesce(roll_rate, 0))
    FROM chain c LEFT JOIN rates r ON r.company = c.company AND from_band = band
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT company, months_ahead, sum(if(band = 'paid', moved, 0)) AS collected,
       sum(if(band = 'paid', money, 0)) AS cumulative_collected, sum(if(band <> 'paid', money, 0)) AS outstanding,
       sum(if(band = '91+', money, 0)) AS over_90
FROM chain WHERE months_ahead > 0 GROUP BY ALL
