-- Fold input restricted to records that had arrived by 2026-02-17T00:00:00Z.
SELECT * FROM validated
WHERE reject_reason IS NULL AND record_key IS NOT NULL
  AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
  AND record_ts <= TIMESTAMPTZ '2026-02-17 00:00:00+00'
