-- Units sold and fulfilled per key in the 7 and 28 days before 2026-03-04T00:00:00Z.
SELECT record_key,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'SALE' AND days <= 7), 0) AS sold_7d,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'SALE'), 0) AS sold_28d,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'FULFILLMENT' AND days <= 7), 0) AS fulfilled_7d,
  coalesce(sum(abs(quantity_delta)) FILTER (WHERE event_type = 'FULFILLMENT'), 0) AS fulfilled_28d
FROM (
  SELECT *, (epoch_us(TIMESTAMPTZ '2026-03-04 00:00:00+00') - epoch_us(coalesce(event_ts, record_ts))) / 86400000000.0 AS days
  FROM first_events
) x
WHERE event_type IN ('SALE', 'FULFILLMENT') AND days > 0 AND days <= 28
GROUP BY record_key
