WITH merged AS {{ledger_upsert}}
SELECT key[1] AS company, key[2] AS cust_id, now.count, now.mean, now.median, now.mode, now.p80, now.p100,
       earlier.count AS previous_count
FROM {{grain_profiles invoice_ledger=merged}} now LEFT JOIN {{grain_profiles}} earlier USING (key)
