-- The relation unaligned(customer_name, cust_id, day, ...) with each day aligned to its payer's weekdays.
WITH moves AS (
    SELECT calendar_date, adjusted_date FROM {{business_days}}
), favourites AS (
    SELECT customer_name, cust_id,
           list(list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
                              collection_weekday) ORDER BY weekday_rank) AS untried
    FROM {{weekday_profile}} GROUP BY ALL
), no_tries AS (
    SELECT *, day AS reached, false AS settled
    FROM (SELECT DISTINCT customer_name, cust_id, day FROM unaligned)
    LEFT JOIN favourites USING (customer_name, cust_id)
), try_1 AS {{weekday_try tries=no_tries}}, try_2 AS {{weekday_try tries=try_1}}, try_3 AS {{weekday_try tries=try_2}},
try_4 AS {{weekday_try tries=try_3}}, try_5 AS {{weekday_try tries=try_4}}, try_6 AS {{weekday_try tries=try_5}},
last_tries AS {{weekday_try tries=try_6}}
SELECT u.*,
       coalesce(adjusted_date, reached + CASE isodow(reached) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END) AS aligned_date
FROM unaligned u
LEFT JOIN last_tries t
    ON u.customer_name IS NOT DISTINCT FROM t.customer_name AND u.cust_id IS NOT DISTINCT FROM t.cust_id
   AND u.day = t.day
LEFT JOIN moves ON calendar_date = reached
