SELECT update_id, ref_nbr, (row_number() OVER postings)::INT AS version, posted_at AS valid_from,
       lead(posted_at) OVER postings AS valid_to, valid_to IS NULL AND change_type = 'upsert' AS is_current,
       change_type, status, amount,
       coalesce(status = 'present' AND lag(status) OVER postings = 'past', false) AS reopened
FROM {{valid_updates}}
WINDOW postings AS (PARTITION BY ref_nbr ORDER BY posted_at, update_id)
