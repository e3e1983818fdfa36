-- Open transfers and the whole days from their first outbound event to 2026-03-04T00:00:00Z.
SELECT correlation_id, o.record_key, o.location_id AS from_location, o.event_time AS first_out_ts,
  CAST(floor(date_diff('microsecond', o.event_time, TIMESTAMPTZ '2026-03-04 00:00:00+00') / 86400000000.0) AS BIGINT) AS age_days,
  t.out_units, t.in_units, t.open_units
FROM transfer_legs t JOIN (
  SELECT *, coalesce(event_ts, record_ts) AS event_time,
    row_number() OVER (PARTITION BY correlation_id ORDER BY coalesce(event_ts, record_ts), log_offset, log_partition) AS departure
  FROM first_events WHERE event_type = 'TRANSFER_OUT'
) o USING (correlation_id)
WHERE o.departure = 1 AND t.open_units > 0
