-- Unprocessed event log records per consumer group and partition after the latest commit.
WITH latest AS (
  SELECT consumer_group, log_partition,
         arg_max(committed_offset, struct_pack(t := committed_at, o := committed_offset)) AS committed_offset,
         max(committed_at) AS committed_at
  FROM consumer_offsets
  GROUP BY consumer_group, log_partition
), records AS (
  SELECT DISTINCT log_partition, log_offset, record_ts FROM event_log
)
SELECT l.consumer_group, l.log_partition, l.committed_offset, l.committed_at,
       count(r.log_offset) AS lag_records, min(r.record_ts) AS oldest_unprocessed
FROM latest l
LEFT JOIN records r ON r.log_partition = l.log_partition AND r.log_offset > l.committed_offset
GROUP BY l.consumer_group, l.log_partition, l.committed_offset, l.committed_at
