-- Stock totals per location.
SELECT location_id, count(*) AS skus, sum(on_hand) AS on_hand, sum(reserved) AS reserved, sum(in_transit) AS in_transit,
       count(*) FILTER (WHERE on_hand = 0) AS out_of_stock
FROM stock_levels GROUP BY location_id
