-- The first arrival of each (key, event id) among keyed valid events.
SELECT log_partition, log_offset, record_key, record_ts, event_id, event_type, sku, location_id, quantity_delta,
       source_system, filled_ts AS event_ts, correlation_id, user_id, reason
FROM (
  SELECT *, coalesce(event_ts, record_ts) AS filled_ts,
         row_number() OVER (PARTITION BY record_key, event_id ORDER BY log_offset, log_partition) AS arrival
  FROM validated WHERE reject_reason IS NULL AND record_key IS NOT NULL
) x
WHERE arrival = 1
