-- One row per event log record: rows repeating (log_partition, log_offset) are copies.
SELECT DISTINCT log_partition, log_offset, record_key, record_ts, value
FROM event_log
