-- The accounts that are clustered, without their segment.
SELECT key[1] AS company, key[2] AS cust_id, median AS median_dso, iqr AS iqr_dso, p100 - median AS tail_days
FROM {{grain_profiles}} WHERE count > 0
