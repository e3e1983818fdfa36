-- Store tickets as canonical sale and return events, one row per sequence number.
SELECT DISTINCT
  seq AS log_offset,
  received_at AS record_ts,
  ticket_id AS event_id,
  CASE WHEN is_return THEN 'RETURN' WHEN NOT is_return THEN 'SALE' END AS event_type,
  item AS sku,
  store AS location_id,
  coalesce(units, 0) AS quantity_delta,
  'POS' AS source_system,
  rung_at AS event_ts,
  CAST(NULL AS VARCHAR) AS correlation_id,
  cashier AS user_id,
  CAST(NULL AS VARCHAR) AS reason
FROM pos_tickets
