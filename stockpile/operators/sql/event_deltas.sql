-- Signed counter changes of each applicable event.
SELECT log_partition, log_offset, record_key, event_type, quantity_delta,
  CASE WHEN event_type IN ('RECEIPT', 'RETURN', 'ADJUSTMENT', 'TRANSFER_IN') THEN quantity_delta
       WHEN event_type IN ('TRANSFER_OUT', 'SALE', 'RESERVATION') THEN -abs(quantity_delta)
       WHEN event_type = 'RELEASE' THEN abs(quantity_delta) ELSE 0 END AS d_on_hand,
  CASE WHEN event_type = 'RESERVATION' THEN abs(quantity_delta)
       WHEN event_type IN ('RELEASE', 'FULFILLMENT') THEN -abs(quantity_delta) ELSE 0 END AS d_reserved,
  CASE WHEN event_type = 'TRANSFER_IN' THEN -quantity_delta ELSE 0 END AS d_in_transit
FROM validated
WHERE reject_reason IS NULL AND record_key IS NOT NULL
  AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
