-- Events the stock fold applies: keyed valid events with |quantity| <= 10^12.
SELECT * FROM validated
WHERE reject_reason IS NULL AND record_key IS NOT NULL
  AND quantity_delta BETWEEN -1000000000000 AND 1000000000000
