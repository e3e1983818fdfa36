-- Share of rejected records per arrival hour and source system.
SELECT window_start, source_system, records, rejected, rejected / records AS error_rate, rejected / records > 0.02 AS flagged
FROM (
  SELECT date_trunc('hour', record_ts) AS window_start, source_system, count(*) AS records,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
  FROM validated GROUP BY 1, 2
) x
