-- Per key, late applied events and the largest lateness in seconds.
SELECT record_key, count(*) AS late_events, max(epoch_us(latest_before) - epoch_us(last_updated)) / 1000000.0 AS max_lateness_seconds
FROM (
  SELECT record_key, last_updated,
         max(last_updated) OVER (PARTITION BY record_key ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM changelog
) x
WHERE last_updated < latest_before
GROUP BY record_key
