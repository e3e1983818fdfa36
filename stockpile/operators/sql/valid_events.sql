-- The valid records, event time filled with the arrival time when missing.
SELECT log_partition, log_offset, record_key, record_ts, event_id, event_type, sku, location_id, quantity_delta,
       source_system, coalesce(event_ts, record_ts) AS event_ts, correlation_id, user_id, reason
FROM validated WHERE reject_reason IS NULL
