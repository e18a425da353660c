WITH classes AS (
    SELECT company,
           CASE WHEN isodow(collection_date) > 5 THEN dayname(collection_date)
                WHEN holiday_date IS NOT NULL THEN 'Holiday' ELSE 'Business' END AS day_class,
           holiday_date IS NOT NULL AS is_holiday, count(*) AS payments, sum(amount) AS amount
    FROM {{clean_ledger}} LEFT JOIN {{federal_holidays}} ON holiday_date = collection_date
    WHERE status = 'past' AND collection_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, amount / sum(amount) OVER (PARTITION BY company) AS amount_share FROM classes
