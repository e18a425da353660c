SELECT type AS source, pred_date,
       coalesce(sum(amount) FILTER (calendar = 'federal'), 0) AS federal_amount,
       coalesce(sum(amount) FILTER (calendar = 'extended'), 0) AS extended_amount
FROM (
    SELECT *, 'federal' AS calendar FROM {{combined_dashboard calendar=federal}}
    UNION ALL
    SELECT *, 'extended' FROM {{combined_dashboard calendar=extended}}
)
GROUP BY ALL
