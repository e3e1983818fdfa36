-- Outbound and inbound transfer units per correlation id, each event id once per key.
SELECT correlation_id,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'TRANSFER_OUT'), 0) AS out_units,
  coalesce(sum(quantity_delta) FILTER (WHERE event_type = 'TRANSFER_IN'), 0) AS in_units,
  count(DISTINCT location_id) FILTER (WHERE event_type = 'TRANSFER_OUT') AS out_locations,
  count(DISTINCT location_id) FILTER (WHERE event_type = 'TRANSFER_IN') AS in_locations,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'TRANSFER_OUT'), 0)
    - coalesce(sum(quantity_delta) FILTER (WHERE event_type = 'TRANSFER_IN'), 0) AS open_units
FROM (
  SELECT *, row_number() OVER (PARTITION BY record_key, event_id ORDER BY log_offset, log_partition) AS arrival
  FROM validated WHERE reject_reason IS NULL AND record_key IS NOT NULL
) x
WHERE arrival = 1 AND event_type IN ('TRANSFER_OUT', 'TRANSFER_IN') AND correlation_id IS NOT NULL
  AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
GROUP BY correlation_id
