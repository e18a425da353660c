-- The deciding update of each document.
SELECT * FROM {{valid_updates}}
QUALIFY row_number() OVER (PARTITION BY ref_nbr ORDER BY posted_at DESC, update_id DESC) = 1
