-- Decoded payload fields and the decoding error of every record.
SELECT log_partition, log_offset, record_key, record_ts, event_id, event_type, sku, location_id, quantity_delta,
       source_system, event_ts, correlation_id, user_id, reason,
       CASE WHEN reject_reason IN ('null_event', 'malformed_json', 'unknown_event_type') THEN reject_reason END AS decode_error
FROM validated
