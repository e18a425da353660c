-- The relation to_predict(key, customer_name, cust_id, doc_date, as_of, ...) with the lowest rung of
-- its key's ladder whose aligned date lies after as_of.
WITH days AS (
    SELECT DISTINCT key, customer_name, cust_id, doc_date, as_of FROM to_predict
), unaligned AS (
    SELECT days.*, rung,
           CASE WHEN NOT {{pull_near_cutoff}} OR doc_date + offset_days - as_of < -6 THEN doc_date + offset_days
                WHEN doc_date + offset_days - as_of >= 10 THEN doc_date + offset_days - 7
                ELSE as_of + 2 END AS day
    FROM days JOIN {{delay_ladders}} USING (key)
), winners AS (
    SELECT key, customer_name, cust_id, doc_date, as_of,
           min(rung) AS rung, arg_min(aligned_date, rung) AS pred_date
    FROM {{aligned_dates}} WHERE aligned_date > as_of GROUP BY ALL
)
SELECT *, (floor((pred_date - as_of - 1) / 7) + 1)::INT AS week
FROM to_predict LEFT JOIN winners USING (key, customer_name, cust_id, doc_date, as_of)
