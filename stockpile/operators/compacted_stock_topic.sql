-- Newest record per key of the stock-level topic; keys whose newest record is a tombstone are dropped.
WITH newest AS (
  SELECT record_key,
         arg_max(struct_pack(log_partition := log_partition, log_offset := log_offset, value := value, record_ts := record_ts),
                 struct_pack(o := log_offset, p := log_partition)) AS r
  FROM stock_topic
  GROUP BY record_key
)
SELECT record_key, r.log_partition AS log_partition, r.log_offset AS log_offset, r.value AS value, r.record_ts AS record_ts
FROM newest
WHERE r.value IS NOT NULL
