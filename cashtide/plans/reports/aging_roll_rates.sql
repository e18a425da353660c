WITH month_ends AS (
    SELECT last_day(DATE '2023-01-01' + to_months(n::INT)) AS this_end, last_day(this_end + 1) AS next_end,
           ['current', '1-30', '31-60', '61-90', '91+'] AS bands
    FROM range(17) AS months(n)
), moves AS (
    SELECT company, amount, bands[least(4, greatest(0, ceil((this_end - due_date) / 30)))::INT + 1] AS from_band,
           if(status = 'past' AND collection_date <= next_end, 'paid',
              bands[least(4, greatest(0, ceil((next_end - due_date) / 30)))::INT + 1]) AS to_band
    FROM {{traceable_rows}}, month_ends
    WHERE due_date IS NOT NULL AND doc_date <= this_end AND (status = 'present' OR collection_date > this_end)
)
SELECT company, from_band, to_band, count(*) AS moves, sum(amount) AS amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY company, from_band) AS roll_rate
FROM moves GROUP BY company, from_band, to_band
