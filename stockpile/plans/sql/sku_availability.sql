-- Stock of each SKU summed over its locations.
SELECT sku, count(*) AS locations, sum(on_hand) AS on_hand, sum(reserved) AS reserved, sum(in_transit) AS in_transit,
       sum(available_to_sell) AS available_to_sell,
       coalesce(sum(available_to_sell) FILTER (WHERE location_id = 'ONLINE'), 0) AS online_available
FROM stock_levels GROUP BY sku
