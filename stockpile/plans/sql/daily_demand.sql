-- Units sold, returned, reserved and fulfilled per key and event day, each event id once.
SELECT record_key, CAST(coalesce(event_ts, record_ts) AS DATE) AS event_date,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'SALE'), 0) AS sold,
  coalesce(sum(quantity_delta) FILTER (WHERE event_type = 'RETURN'), 0) AS returned,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'RESERVATION'), 0) AS reserved,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'FULFILLMENT'), 0) AS fulfilled
FROM (
  SELECT *, row_number() OVER (PARTITION BY record_key, event_id ORDER BY log_offset, log_partition) AS arrival
  FROM validated WHERE reject_reason IS NULL AND record_key IS NOT NULL
) x
WHERE arrival = 1 AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
GROUP BY 1, 2
