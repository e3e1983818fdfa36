-- Current stock of every key whose sku is 'SKU-42'.
SELECT * FROM stock_levels WHERE sku = 'SKU-42'
