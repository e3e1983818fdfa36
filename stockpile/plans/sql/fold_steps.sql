-- Every applied event folded row by row with a recursive query over fold_events: the state
-- before and after it, its deltas and times, in log order per key, counters floored at zero.
SELECT * FROM (
  WITH RECURSIVE steps AS (
    SELECT record_key, log_offset, record_ts, sku, location_id, coalesce(event_ts, record_ts) AS event_ts,
      row_number() OVER (PARTITION BY record_key ORDER BY log_offset, log_partition) AS i,
      CASE WHEN event_type IN ('RECEIPT', 'RETURN', 'ADJUSTMENT', 'TRANSFER_IN') THEN quantity_delta
           WHEN event_type IN ('TRANSFER_OUT', 'SALE', 'RESERVATION') THEN -abs(quantity_delta)
           WHEN event_type = 'RELEASE' THEN abs(quantity_delta) ELSE 0 END AS dh,
      CASE WHEN event_type = 'RESERVATION' THEN abs(quantity_delta)
           WHEN event_type IN ('RELEASE', 'FULFILLMENT') THEN -abs(quantity_delta) ELSE 0 END AS dr,
      CASE WHEN event_type = 'TRANSFER_IN' THEN -quantity_delta ELSE 0 END AS dt
    FROM fold_events
  ), fold AS (
    SELECT record_key, i, sku, location_id, greatest(0, dh) AS h, greatest(0, dr) AS r, greatest(0, dt) AS t,
           0::BIGINT AS prev_h, 0::BIGINT AS prev_r, 0::BIGINT AS prev_t, dh, dr, dt, event_ts, record_ts, log_offset
    FROM steps WHERE i = 1
    UNION ALL
    SELECT s.record_key, s.i, f.sku, f.location_id, greatest(0, f.h + s.dh), greatest(0, f.r + s.dr), greatest(0, f.t + s.dt),
           f.h, f.r, f.t, s.dh, s.dr, s.dt, s.event_ts, s.record_ts, s.log_offset
    FROM fold f JOIN steps s ON s.record_key = f.record_key AND s.i = f.i + 1
  )
  SELECT * FROM fold
)
