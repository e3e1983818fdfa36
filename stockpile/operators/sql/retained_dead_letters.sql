-- Dead letters received within 7 days before 2026-03-04T00:00:00Z.
SELECT v.*, r.value
FROM validated v
JOIN (SELECT DISTINCT log_partition, log_offset, value FROM event_log) r USING (log_partition, log_offset)
WHERE v.reject_reason IS NOT NULL
  AND v.record_ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' - INTERVAL 604800000 MILLISECOND
