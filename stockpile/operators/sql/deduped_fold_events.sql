-- Events the idempotent fold applies: the first arrival of each (key, event id), |quantity| <= 10^12.
SELECT * EXCLUDE (arrival) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_key, event_id ORDER BY log_offset, log_partition) AS arrival
  FROM validated WHERE reject_reason IS NULL AND record_key IS NOT NULL
) x
WHERE arrival = 1 AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
