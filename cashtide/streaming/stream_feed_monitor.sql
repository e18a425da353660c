SELECT date_trunc('hour', posted_at) AS hour_start, count(*) AS deliveries, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (ref_nbr IS NULL OR change_type NOT IN ('upsert', 'delete')) AS invalid_updates,
       count(DISTINCT update_id) FILTER (received_at > posted_at + INTERVAL 24 HOUR) AS late_updates,
       floor(max(epoch_us(received_at) - epoch_us(posted_at)) / 1e6)::BIGINT AS max_lag_seconds
FROM ledger_updates GROUP BY ALL
