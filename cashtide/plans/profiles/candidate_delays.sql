SELECT key[1] AS company, key[2] AS cust_id, rung, delay_days, offset_days FROM {{delay_ladders}}
