-- Valid events and units per event-time hour and type.
SELECT date_trunc('hour', coalesce(event_ts, record_ts)) AS window_start, event_type, count(*) AS events,
       coalesce(sum(CASE WHEN quantity_delta BETWEEN -1000000000000 AND 1000000000000 THEN abs(quantity_delta) END), 0) AS units
FROM validated WHERE reject_reason IS NULL GROUP BY 1, 2
