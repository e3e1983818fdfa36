-- The last stock update per key and hour of the producing event's arrival.
SELECT record_key, sku, location_id, h AS on_hand, r AS reserved, t AS in_transit, event_ts AS last_updated,
       i AS version, log_offset AS last_offset, greatest(0, h) AS available_to_sell, h + t AS total_quantity,
       flush_start
FROM (
  SELECT *, date_trunc('hour', record_ts) AS flush_start,
         row_number() OVER (PARTITION BY record_key, date_trunc('hour', record_ts) ORDER BY i DESC) AS newest
  FROM fold_steps
) x
WHERE newest = 1
