WITH profiles AS (
    FROM {{grain_profiles grain=company}}
    UNION ALL FROM {{grain_profiles grain=company_id}}
    UNION ALL FROM {{grain_profiles grain=customer_name}}
    UNION ALL FROM {{grain_profiles grain=customer_name+cust_id}}
    UNION ALL FROM {{grain_profiles grain=company+cust_id}}
)
SELECT grain,
       key[list_position(split(grain, '+'), 'company')] AS company,
       key[list_position(split(grain, '+'), 'company_id')] AS company_id,
       key[list_position(split(grain, '+'), 'customer_name')] AS customer_name,
       key[list_position(split(grain, '+'), 'cust_id')] AS cust_id,
       * EXCLUDE (grain, key, p25, p75)
FROM profiles
