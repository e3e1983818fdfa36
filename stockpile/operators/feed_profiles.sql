-- Repeats, missing fields, unknown names and late event times per raw feed (messages = distinct seq).
WITH blank AS (SELECT '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*' AS p),
wms AS (SELECT DISTINCT * FROM wms_movements),
pos AS (SELECT DISTINCT * FROM pos_tickets),
ecom AS (SELECT DISTINCT * FROM ecom_messages)
SELECT 'warehouse' AS feed, (SELECT count(*) FROM wms_movements) AS row_count, count(*) AS messages,
       count(DISTINCT movement_id) AS distinct_ids, count(movement_id) - count(DISTINCT movement_id) AS resent,
       count(*) FILTER (WHERE item IS NULL) AS null_items,
       count(*) FILTER (WHERE item IS NOT NULL AND regexp_full_match(item, (SELECT p FROM blank))) AS blank_items,
       count(*) FILTER (WHERE movement IS NULL OR movement NOT IN ('RECEIPT', 'TRANSFER_IN', 'TRANSFER_OUT', 'ADJUSTMENT')) AS unknown_types,
       count(*) FILTER (WHERE moved_at < received_at - INTERVAL 1 HOUR) AS late
FROM wms
UNION ALL
SELECT 'store', (SELECT count(*) FROM pos_tickets), count(*), count(DISTINCT ticket_id), count(ticket_id) - count(DISTINCT ticket_id),
       count(*) FILTER (WHERE item IS NULL),
       count(*) FILTER (WHERE item IS NOT NULL AND regexp_full_match(item, (SELECT p FROM blank))),
       count(*) FILTER (WHERE is_return IS NULL),
       count(*) FILTER (WHERE rung_at < received_at - INTERVAL 1 HOUR)
FROM pos
UNION ALL
SELECT 'ecommerce', (SELECT count(*) FROM ecom_messages), count(*), count(DISTINCT message_id), count(message_id) - count(DISTINCT message_id),
       count(*) FILTER (WHERE item IS NULL),
       count(*) FILTER (WHERE item IS NOT NULL AND regexp_full_match(item, (SELECT p FROM blank))),
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('RESERVATION', 'RELEASE', 'FULFILLMENT')),
       count(*) FILTER (WHERE make_timestamp(epoch_micros) < CAST(received_at AS TIMESTAMP) - INTERVAL 1 HOUR)
FROM ecom
