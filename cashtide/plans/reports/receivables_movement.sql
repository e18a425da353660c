WITH exported AS (
    SELECT ref_nbr, company, amount FROM {{clean_ledger}} WHERE status = 'present'
), postings AS (
    SELECT ref_nbr, change_type, status, coalesce(upper(company), 'Not Available') AS company,
           if(change_type = 'upsert' AND status = 'present' AND amount > 0, amount, 0) AS amount,
           (floor((posted_at::DATE - DATE '{{cutoff}}' - 1) / 7) + 1)::INT AS week,
           row_number() OVER (PARTITION BY ref_nbr ORDER BY posted_at, update_id) AS turn
    FROM {{valid_updates}}
), held AS (
    SELECT ref_nbr, company, amount, 0 AS turn FROM exported
    UNION ALL
    SELECT ref_nbr, company, amount, turn FROM postings WHERE amount > 0
), classed AS (
    SELECT ref_nbr, turn, week AS moved_in,
           CASE WHEN change_type = 'delete' THEN 'voided'
                WHEN status = 'past' THEN 'settled'
                WHEN turn = 1 AND known IS NULL THEN 'invoiced'
                WHEN was_open IS NULL THEN 'reopened'
                ELSE 'adjusted' END AS kind
    FROM postings
    LEFT JOIN (SELECT DISTINCT ref_nbr, true AS known FROM invoice_ledger) USING (ref_nbr)
    LEFT JOIN (SELECT DISTINCT ref_nbr, turn + 1 AS turn, true AS was_open FROM held) USING (ref_nbr, turn)
), changes AS (
    SELECT company, amount, moved_in, kind FROM held LEFT JOIN classed USING (ref_nbr, turn)
    UNION ALL
    SELECT company, -amount, moved_in, kind FROM held h JOIN classed c ON c.ref_nbr = h.ref_nbr AND c.turn = h.turn + 1
)
SELECT company, week, sum(if(moved_in >= week, 0, amount)) AS opening,
       sum(if(moved_in = week AND kind = 'invoiced', amount, 0)) AS invoiced,
       sum(if(moved_in = week AND kind = 'settled', amount, 0)) AS settled,
       sum(if(moved_in = week AND kind = 'voided', amount, 0)) AS voided,
       sum(if(moved_in = week AND kind = 'reopened', amount, 0)) AS reopened,
       sum(if(moved_in = week AND kind = 'adjusted', amount, 0)) AS adjusted,
       sum(if(moved_in > week, 0, amount)) AS closing
FROM changes, (SELECT DISTINCT week FROM postings) GROUP BY company, week
