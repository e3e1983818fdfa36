-- Units reserved, released, fulfilled and open per shop order and SKU, each message id once.
SELECT order_id, item AS sku,
  coalesce(sum(abs(units)) FILTER (WHERE action = 'RESERVATION'), 0) AS reserved,
  coalesce(sum(abs(units)) FILTER (WHERE action = 'RELEASE'), 0) AS released,
  coalesce(sum(abs(units)) FILTER (WHERE action = 'FULFILLMENT'), 0) AS fulfilled,
  coalesce(sum(CASE WHEN action = 'RESERVATION' THEN abs(units) ELSE -abs(units) END), 0) AS open_units,
  min(coalesce(make_timestamptz(epoch_micros), received_at)) FILTER (WHERE action = 'RESERVATION') AS reserved_at
FROM (
  SELECT * REPLACE (coalesce(units, 0) AS units), row_number() OVER (PARTITION BY order_id, item, message_id ORDER BY seq) AS arrival
  FROM ecom_messages
  WHERE action IN ('RESERVATION', 'RELEASE', 'FULFILLMENT') AND order_id IS NOT NULL
    AND trim(message_id) <> '' AND trim(item) <> '' AND trim(node) <> ''
    AND coalesce(units, 0) BETWEEN -1000000000000 AND 1000000000000
) x
WHERE arrival = 1
GROUP BY order_id, item
