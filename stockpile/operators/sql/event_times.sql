-- Event time (payload time, else arrival time) of every decodable record, also as epoch milliseconds.
SELECT log_partition, log_offset, record_key, event_id, event_ts, record_ts,
       coalesce(event_ts, record_ts) AS event_time,
       CAST(floor(epoch_us(coalesce(event_ts, record_ts)) / 1000.0) AS BIGINT) AS event_millis
FROM validated
WHERE reject_reason IS NULL OR reject_reason NOT IN ('null_event', 'malformed_json', 'unknown_event_type')
