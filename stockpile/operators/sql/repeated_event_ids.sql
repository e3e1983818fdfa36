-- Event ids delivered more than once under a key, and whether all payloads are identical.
SELECT v.record_key, v.event_id, count(*) AS copies, min(v.log_offset) AS first_offset, max(v.log_offset) AS last_offset,
       count(DISTINCT r.value) = 1 AS same_payload
FROM validated v
JOIN (SELECT DISTINCT log_partition, log_offset, value FROM event_log) r USING (log_partition, log_offset)
WHERE v.reject_reason IS NULL AND v.record_key IS NOT NULL
GROUP BY v.record_key, v.event_id
HAVING count(*) >= 2
