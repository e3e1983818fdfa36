-- Online-shop messages as canonical events, one row per sequence number.
SELECT DISTINCT
  seq AS log_offset,
  received_at AS record_ts,
  message_id AS event_id,
  action AS event_type,
  item AS sku,
  node AS location_id,
  coalesce(units, 0) AS quantity_delta,
  'ECOMMERCE' AS source_system,
  make_timestamp(epoch_micros) AS event_ts,
  order_id AS correlation_id,
  CAST(NULL AS VARCHAR) AS user_id,
  CAST(NULL AS VARCHAR) AS reason
FROM ecom_messages
