-- Records, keys and the hottest key's share per event log partition.
WITH records AS (
  SELECT DISTINCT log_partition, log_offset, record_key FROM event_log
), per_key AS (
  SELECT log_partition, record_key, count(*) AS n FROM records GROUP BY log_partition, record_key
), top AS (
  SELECT log_partition, arg_min(record_key, struct_pack(neg := -n, k := record_key)) AS top_key, max(n) AS top_n
  FROM per_key WHERE record_key IS NOT NULL GROUP BY log_partition
)
SELECT r.log_partition,
       count(*) AS records,
       count(DISTINCT r.record_key) AS key_count,
       count(*) FILTER (WHERE r.record_key IS NULL) AS null_keys,
       any_value(t.top_key) AS top_key,
       any_value(t.top_n) / count(*) AS top_key_share,
       min(r.log_offset) AS min_offset,
       max(r.log_offset) AS max_offset
FROM records r LEFT JOIN top t ON t.log_partition = r.log_partition
GROUP BY r.log_partition
