SELECT ref_nbr, company, cust_id, collection_date, amount, dso_days,
       p25 - 1.5 * iqr AS lower_fence, p75 + 1.5 * iqr AS upper_fence,
       CASE WHEN dso_days < lower_fence THEN 'early' ELSE 'late' END AS side
FROM {{delay_history}} JOIN {{grain_profiles}} ON key = [company, cust_id]
WHERE lower_fence - dso_days > 1e-9 OR dso_days - upper_fence > 1e-9
