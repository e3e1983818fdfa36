-- The three feeds merged into one keyed log in the shared sequence.
WITH feeds AS (
  SELECT DISTINCT seq, received_at, movement_id AS event_id, movement AS event_type, item, site AS location_id,
         coalesce(units, 0) AS quantity_delta, 'WMS' AS source_system, moved_at AS event_ts,
         CAST(NULL AS VARCHAR) AS correlation_id, CAST(NULL AS VARCHAR) AS user_id, note AS reason
  FROM wms_movements
  UNION ALL
  SELECT DISTINCT seq, received_at, ticket_id, CASE WHEN is_return THEN 'RETURN' WHEN NOT is_return THEN 'SALE' END,
         item, store, coalesce(units, 0), 'POS', rung_at, CAST(NULL AS VARCHAR), cashier, CAST(NULL AS VARCHAR)
  FROM pos_tickets
  UNION ALL
  SELECT DISTINCT seq, received_at, message_id, action, item, node, coalesce(units, 0), 'ECOMMERCE',
         make_timestamp(epoch_micros), order_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM ecom_messages
)
SELECT item || ':' || location_id AS record_key, seq AS log_offset, received_at AS record_ts, event_id, event_type,
       item AS sku, location_id, quantity_delta, source_system, event_ts, correlation_id, user_id, reason
FROM feeds
