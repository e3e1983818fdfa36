-- The producer key sku:locationId of each valid event and whether it equals the record key.
SELECT log_partition, log_offset, record_key, sku || ':' || location_id AS derived_key,
       coalesce(sku || ':' || location_id = record_key, false) AS matches
FROM validated WHERE reject_reason IS NULL
