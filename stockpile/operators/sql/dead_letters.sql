-- Rejected records with their raw payload and reason.
SELECT v.*, r.value
FROM validated v
JOIN (SELECT DISTINCT log_partition, log_offset, value FROM event_log) r USING (log_partition, log_offset)
WHERE v.reject_reason IS NOT NULL
