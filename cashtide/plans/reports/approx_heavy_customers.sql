SELECT company, cust_id, sum(sum(amount)) OVER (PARTITION BY company) AS company_amount,
       sum(amount) / company_amount AS estimated_share
FROM {{clean_ledger}} GROUP BY company, cust_id
QUALIFY sum(amount) * 100 >= company_amount
