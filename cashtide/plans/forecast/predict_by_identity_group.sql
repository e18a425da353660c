WITH identities AS {{customer_identity_groups}}, measured AS (
    SELECT [company, coalesce(group_id, cust_id)] AS key, dso_days AS value
    FROM {{delay_history}} LEFT JOIN identities USING (cust_id)
), group_profiles AS {{profile_statistics}}, to_predict AS (
    SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, coalesce(g.group_id, cust_id) AS group_id,
           pred_date AS standard_pred_date, week AS standard_week,
           [company, coalesce(g.group_id, cust_id)] AS key, DATE '{{cutoff}}' AS as_of
    FROM {{predict_open_invoices}} LEFT JOIN identities g USING (cust_id)
)
SELECT ref_nbr, company, cust_id, customer_name, doc_date, amount, group_id, standard_pred_date,
       coalesce(standard_pred_date, p.pred_date) AS pred_date, coalesce(standard_week, p.week) AS week,
       CASE WHEN standard_pred_date IS NOT NULL THEN 'account' WHEN p.pred_date IS NOT NULL THEN 'group' END AS basis
FROM {{ladder_predictions grain_profiles=group_profiles}} p
