-- Keyed valid events whose payload SKU or location disagrees with the record key.
SELECT log_partition, log_offset, record_key, sku || ':' || location_id AS derived_key, sku, location_id, event_id
FROM validated
WHERE reject_reason IS NULL AND record_key IS NOT NULL
  AND NOT coalesce(sku || ':' || location_id = record_key, false)
