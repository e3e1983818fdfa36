-- Runs of consecutive versions with nothing on hand, paired with the update that refilled them.
WITH marks AS (
  SELECT record_key, i, record_ts,
         h = 0 AND (i = 1 OR prev_h > 0) AS is_start,
         h > 0 AND i > 1 AND prev_h = 0 AS is_end,
         max(i) OVER (PARTITION BY record_key) AS last_i
  FROM fold_steps
), starts AS (
  SELECT record_key, i, record_ts, last_i, row_number() OVER (PARTITION BY record_key ORDER BY i) AS n
  FROM marks WHERE is_start
), ends AS (
  SELECT record_key, i, record_ts, row_number() OVER (PARTITION BY record_key ORDER BY i) AS n
  FROM marks WHERE is_end
)
SELECT s.record_key, s.i AS start_version, s.record_ts AS start_ts, e.i AS end_version, e.record_ts AS end_ts,
       coalesce(e.i - s.i, s.last_i - s.i + 1) AS updates
FROM starts s LEFT JOIN ends e ON e.record_key = s.record_key AND e.n = s.n
