SELECT *, CASE WHEN isodow(holiday_date) > 5 THEN dayname(holiday_date) ELSE 'Holiday' END AS day_label
FROM (
    FROM {{federal_holidays}}
    UNION SELECT 'extended', holiday_date FROM {{federal_holidays}}
    UNION SELECT 'extended', closure_date FROM closure_days WHERE closure_date IS NOT NULL
)
