-- Event log records received within 30 days before 2026-03-04T00:00:00Z, copies included.
SELECT log_partition, log_offset, record_key, record_ts, value
FROM event_log
WHERE record_ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' - INTERVAL 2592000000 MILLISECOND
