"""Open orders and reorder points served from stock, against serving them one by one."""

import collections

from conftest import data_dir
from pyspark.sql import functions as F
from stockpile.plans import planning as P
from stockpile.plans import table_queries as Q


def serve(demands, supplies):
    """``(demand, supply or None, units)``, each demand in full before the next and each supply emptied before the next."""
    given, left = [], [list(s) for s in supplies]
    for name, units in demands:
        while units:
            while left and not left[0][1]:
                left.pop(0)
            taken = min(units, left[0][1]) if left else units
            given.append((name, left[0][0] if left else None, taken))
            units -= taken
            if left:
                left[0][1] -= taken
    return given


def by_sku(rows):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row.sku].append(row)
    return groups


def expected_sources(orders, stock):
    open_orders = by_sku(r for r in orders if r.open_units > 0)
    supplies = by_sku(r for r in stock if r.available_to_sell > 0)
    found = []
    for sku, rows in open_orders.items():
        demands = [(r.order_id, r.open_units) for r in sorted(rows, key=lambda r: (r.reserved_at, r.order_id))]
        places = [(r.location_id, r.available_to_sell) for r in sorted(supplies[sku], key=lambda r: (-r.available_to_sell, r.location_id))]
        found += [(order, sku, place, units) for order, place, units in serve(demands, places)]
    return found


def test_orders_are_served_one_after_the_other(spark):
    # Made-up orders and stock: one SKU has too little, one has none.
    orders = spark.createDataFrame(
        [("o1", "a", 5, 30), ("o2", "a", 7, 10), ("o3", "a", 4, 20), ("o4", "b", 2, 10), ("o5", "a", -3, 1), ("o6", "a", 9, 20)],
        "order_id string, sku string, open_units long, at long",
    ).withColumn("reserved_at", F.timestamp_seconds("at"))
    stock = spark.createDataFrame([("a", "x", 6), ("a", "y", 6), ("a", "z", 8), ("a", "empty", 0)], "sku string, location_id string, available_to_sell long")
    found = sorted(map(tuple, P.order_sourcing(orders, stock).collect()), key=str)
    assert found == sorted(expected_sources(orders.collect(), stock.collect()), key=str)
    assert ("o4", "b", None, 2) in found and ("o1", "a", None, 5) in found


def test_sourcing_of_the_feeds_adds_up(spark):
    d = data_dir("odd")
    found = Q.order_sourcing(spark, d).collect()
    per_order = collections.Counter()
    for r in found:
        assert r.units > 0
        per_order[r.order_id, r.sku] += r.units
    assert per_order == {(r.order_id, r.sku): r.open_units for r in Q.order_reservations(spark, d).collect() if r.open_units > 0}


def test_transfers_fill_the_largest_lack_first(spark):
    d = data_dir("sf0.01")
    points = {r.location_id: r.min_available for r in spark.read.parquet(f"{d}/reorder_points.parquet").collect()}
    expected = []
    for sku, rows in by_sku(Q.stock_levels(spark, d).collect()).items():
        spare = {r.record_key: r.available_to_sell - max(0, points[r.location_id]) for r in rows if points.get(r.location_id) is not None}
        lacking = sorted(((k, -v) for k, v in spare.items() if v < 0), key=lambda kv: (-kv[1], kv[0]))
        giving = sorted(((k, v) for k, v in spare.items() if v > 0), key=lambda kv: (-kv[1], kv[0]))
        expected += [(sku, giver, taker, units) for taker, giver, units in serve(lacking, giving) if giver]
    found = Q.stock_rebalancing(spark, d)
    assert expected and sorted(map(tuple, found.select("sku", "from_key", "to_key", "units").collect())) == sorted(expected)
