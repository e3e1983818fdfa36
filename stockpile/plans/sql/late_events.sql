-- Every applied event with its stock, flagged late when its event time is before an earlier event's.
SELECT record_key, version, last_offset AS log_offset, last_updated AS event_time,
       coalesce(last_updated < max(last_updated) OVER (PARTITION BY record_key ORDER BY version
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late,
       on_hand, reserved, in_transit, last_updated
FROM changelog
