-- Warehouse movements as canonical events, one row per sequence number.
SELECT DISTINCT
  seq AS log_offset,
  received_at AS record_ts,
  movement_id AS event_id,
  movement AS event_type,
  item AS sku,
  site AS location_id,
  coalesce(units, 0) AS quantity_delta,
  'WMS' AS source_system,
  moved_at AS event_ts,
  CAST(NULL AS VARCHAR) AS correlation_id,
  CAST(NULL AS VARCHAR) AS user_id,
  note AS reason
FROM wms_movements
