SELECT * FROM (FROM {{business_days calendar=federal}} UNION ALL FROM {{business_days calendar=extended}})
WHERE year(calendar_date) BETWEEN 2022 AND 2028
