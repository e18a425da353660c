WITH by_account AS (
    WITH to_predict AS {{open_invoices}}
    SELECT * EXCLUDE (key, rung, week, pred_date), pred_date AS account_date FROM {{ladder_predictions}}
), by_entity AS (
    WITH to_predict AS (SELECT *, [company_id] AS key FROM by_account)
    SELECT * EXCLUDE (key, rung, week, pred_date), pred_date AS entity_date
    FROM {{ladder_predictions grain=company_id}}
), to_predict AS (
    SELECT *, [company] AS key FROM by_entity
)
SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, company_id,
       entities.median AS company_id_median, companies.median AS company_median,
       CASE WHEN account_date IS NOT NULL THEN 'company+cust_id'
            WHEN entity_date IS NOT NULL THEN 'company_id'
            WHEN p.pred_date IS NOT NULL THEN 'company' END AS basis,
       coalesce(account_date, entity_date, p.pred_date) AS pred_date,
       (floor((coalesce(account_date, entity_date, p.pred_date) - as_of - 1) / 7) + 1)::INT AS week
FROM {{ladder_predictions grain=company}} p
LEFT JOIN {{grain_profiles grain=company_id}} entities ON entities.key = [company_id]
LEFT JOIN {{grain_profiles grain=company}} companies ON companies.key = [company]
