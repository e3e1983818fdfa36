-- Current stock of the keys from 'SKU-1000' (inclusive) to 'SKU-2' (exclusive).
SELECT * FROM stock_levels WHERE record_key >= 'SKU-1000' AND record_key < 'SKU-2'
