-- The stock record after every applied event (versions 1..n per key).
SELECT record_key, sku, location_id, h AS on_hand, r AS reserved, t AS in_transit, event_ts AS last_updated,
       i AS version, log_offset AS last_offset, greatest(0, h) AS available_to_sell, h + t AS total_quantity
FROM fold_steps
