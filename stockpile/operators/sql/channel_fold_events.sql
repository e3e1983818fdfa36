-- Events of the three raw feeds that the stock fold applies.
SELECT *, 0 AS log_partition FROM merged_channels
WHERE record_key IS NOT NULL AND trim(event_id) <> '' AND trim(sku) <> '' AND trim(location_id) <> ''
  AND event_type IN ('RECEIPT', 'TRANSFER_IN', 'TRANSFER_OUT', 'ADJUSTMENT', 'SALE', 'RETURN', 'RESERVATION', 'RELEASE', 'FULFILLMENT')
  AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
