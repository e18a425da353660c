SELECT key[1] AS company, key[2] AS cust_id, rung, delay_days FROM {{delay_ladders gap=0 ratio=0.5}}
