-- The twenty keys with the most units sold, ties by key.
SELECT CAST(row_number() OVER (ORDER BY sold DESC, record_key) AS INTEGER) AS sales_rank, record_key, sold
FROM (
  SELECT record_key, sum(abs(quantity_delta)) AS sold
  FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key, event_id ORDER BY log_offset, log_partition) AS arrival
    FROM validated WHERE reject_reason IS NULL AND record_key IS NOT NULL
  ) x
  WHERE arrival = 1 AND event_type = 'SALE' AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
  GROUP BY record_key
) s
ORDER BY sold DESC, record_key
LIMIT 20
