-- Keys with more reserved than on hand.
SELECT record_key, location_id, on_hand, reserved, reserved - on_hand AS exposure
FROM stock_levels WHERE reserved > on_hand
