-- Replayed stock beside the published stock of every key that either side holds.
SELECT coalesce(s.record_key, t.record_key) AS record_key,
  CASE WHEN t.record_key IS NULL THEN 'log_only' WHEN s.record_key IS NULL THEN 'topic_only'
       WHEN (s.on_hand, s.reserved, s.in_transit) IS NOT DISTINCT FROM (t.on_hand, t.reserved, t.in_transit) THEN 'equal'
       ELSE 'different' END AS status,
  s.on_hand, s.reserved, s.in_transit,
  t.on_hand AS topic_on_hand, t.reserved AS topic_reserved, t.in_transit AS topic_in_transit
FROM stock_levels s FULL JOIN recovered_stock t ON s.record_key = t.record_key
