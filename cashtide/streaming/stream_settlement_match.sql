WITH postings AS (FROM {{valid_updates}} WHERE change_type = 'upsert' AND amount > 0)
SELECT o.update_id AS open_update_id, s.update_id AS paid_update_id, ref_nbr,
       (epoch_us(s.posted_at) - epoch_us(o.posted_at)) / 3.6e9 AS hours_to_settle,
       (s.amount - o.amount)::DECIMAL(18, 2) AS amount_change
FROM postings o JOIN postings s USING (ref_nbr)
WHERE o.status = 'present' AND s.status = 'past'
  AND s.posted_at BETWEEN o.posted_at AND o.posted_at + INTERVAL 120 DAY
