WITH plan_keys AS (
    SELECT bfc, sfc, billing_customer_id, unique_id, customer_name1, count(*) AS plan_rows,
           sum(greatest(fcst_0, 0)) + sum(greatest(fcst_1, 0)) + sum(greatest(fcst_2, 0))
               + sum(greatest(fcst_3, 0)) AS plan_amount
    FROM {{normalised_plan}} GROUP BY ALL
), matched AS (
    SELECT p.*, count(cust_id) AS mapping_rows, count(DISTINCT [cust_id, customer_name]) AS customers,
           min(cust_id) AS id, min(customer_name) AS name
    FROM plan_keys p LEFT JOIN {{normalised_mapping}} m
        ON p.bfc IS NOT DISTINCT FROM m.bfc AND p.sfc IS NOT DISTINCT FROM m.sfc
       AND p.billing_customer_id = m.billing_customer_id AND p.unique_id = m.unique_id
       AND p.customer_name1 = m.customer_name1
    GROUP BY ALL
)
SELECT bfc, sfc, billing_customer_id, unique_id, customer_name1, plan_rows, mapping_rows, plan_amount,
       CASE WHEN mapping_rows = 0 THEN 'unmapped'
            WHEN customers > 1 THEN 'conflicting'
            WHEN mapping_rows > 1 THEN 'repeated'
            WHEN contains(id, 'TBD') OR id = 'NAN' THEN 'placeholder'
            WHEN id NOT IN (SELECT match_id FROM {{trailing_mean_dso}} WHERE mean_dso IS NOT NULL) THEN 'no_history'
            WHEN NOT EXISTS (FROM {{weekday_profile}} WHERE customer_name = name AND cust_id = id)
            THEN 'no_weekday_profile'
            ELSE 'ok' END AS finding
FROM matched
