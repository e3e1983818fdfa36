-- Keyed valid events whose quantity is beyond 10^12 in magnitude.
SELECT log_partition, log_offset, record_key, event_id, event_type, quantity_delta, 'quantity_out_of_range' AS fail_reason
FROM validated
WHERE reject_reason IS NULL AND record_key IS NOT NULL
  AND NOT (quantity_delta BETWEEN -1000000000000 AND 1000000000000)
