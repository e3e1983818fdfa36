-- Topic records whose version is not the previous record's version + 1, per key in log order.
SELECT record_key, log_offset, prev_offset, prev_version, version,
       CASE WHEN version > prev_version + 1 THEN 'gap' WHEN version = prev_version THEN 'repeat'
            WHEN version < prev_version THEN 'regress' END AS kind
FROM (
  SELECT record_key, log_offset, version,
         lag(log_offset) OVER (PARTITION BY record_key ORDER BY log_offset, log_partition) AS prev_offset,
         lag(version) OVER (PARTITION BY record_key ORDER BY log_offset, log_partition) AS prev_version
  FROM decoded_topic WHERE parse_error IS NULL
) x
WHERE prev_offset IS NOT NULL AND version IS DISTINCT FROM prev_version + 1
