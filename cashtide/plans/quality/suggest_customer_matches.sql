-- DuckDB measures distance in bytes, so the characters that occur are first renumbered as single bytes.
WITH wanted AS (
    SELECT DISTINCT customer_name1 FROM {{map_plan_customers}} WHERE NOT mapped AND customer_name1 IS NOT NULL
), known AS (
    SELECT customer_name, cust_id, count(*) AS ledger_rows FROM {{clean_ledger}}
    WHERE upper(customer_name) <> 'NOT AVAILABLE' AND upper(cust_id) <> 'NOT AVAILABLE' GROUP BY ALL
), alphabet AS (
    SELECT string_agg(letter, '') AS letters,
           array_to_string([chr(n::INT) FOR n IN range(1, count(*) + 1)], '') AS bytes
    FROM (SELECT DISTINCT unnest(split(customer_name1, '')) AS letter
          FROM (FROM wanted UNION SELECT customer_name FROM known))
), near AS (
    SELECT customer_name1, customer_name, cust_id, levenshtein(w.code, k.code)::INT AS distance, ledger_rows
    FROM (SELECT wanted.*, translate(customer_name1, letters, bytes) AS code FROM wanted, alphabet) w,
         (SELECT known.*, translate(customer_name, letters, bytes) AS code FROM known, alphabet) k
    WHERE abs(length(w.code) - length(k.code)) <= 2 AND distance <= 2
)
SELECT customer_name1, count(distance) OVER (PARTITION BY customer_name1) AS candidates,
       customer_name, cust_id, distance, ledger_rows
FROM wanted LEFT JOIN near USING (customer_name1)
QUALIFY row_number() OVER (PARTITION BY customer_name1 ORDER BY distance, ledger_rows DESC, customer_name, cust_id) = 1
