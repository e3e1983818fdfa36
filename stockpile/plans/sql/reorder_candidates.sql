-- Keys with less to sell than their location's reorder point, and their recent sales.
SELECT s.record_key, s.sku, s.location_id, s.available_to_sell, p.min_available,
  coalesce(v.sold_7d, 0) AS sold_7d, coalesce(v.sold_28d, 0) AS sold_28d,
  coalesce(v.fulfilled_7d, 0) AS fulfilled_7d, coalesce(v.fulfilled_28d, 0) AS fulfilled_28d
FROM stock_levels s JOIN reorder_points p USING (location_id) LEFT JOIN recent_sales v ON v.record_key = s.record_key
WHERE s.available_to_sell < p.min_available
