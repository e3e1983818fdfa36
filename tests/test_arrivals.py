"""Stock by the time of arrival where arrival times fall while log positions rise, on made-up events."""

import datetime as dt
import json
import random

import pytest

import brute_force as B
from stockpile import schemas
from stockpile.operators import decode as D
from stockpile.operators import fold, runs
from stockpile.plans import reports as R
from stockpile.sources.tables import distinct_records

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def record(offset, key, day, kind, units, second=0):
    sku, location = key.split(":")
    value = {"eventId": f"e{offset}", "eventType": kind, "sku": f"{sku}@{offset}", "locationId": location, "quantityDelta": units}
    return (0, offset, key, json.dumps(value), START + dt.timedelta(days=day, seconds=second))


def made_up_log(seed=3, events=900, days=9):
    """One key in order, one whose arrival days are random, one that falls back now and then."""
    draw = random.Random(seed)
    rows = []
    for offset in range(events):
        key = draw.choice(["steady:A", "random:A", "backfilled:A"])
        day = offset * days // events
        if key == "random:A":
            day = draw.randrange(days)
        elif key == "backfilled:A" and draw.random() < 0.05:
            day = draw.randrange(day + 1)
        rows.append(record(offset, key, day, draw.choice(schemas.EVENT_TYPES), draw.randint(-5, 20), draw.randrange(86_400)))
    return rows + rows[:50]  # the first records landed twice


def fold_input(spark, rows, rows_per_segment=None):
    log = spark.createDataFrame(rows, schemas.ENVELOPE)
    plan = fold.plan_segments(log, rows_per_segment) if rows_per_segment else None
    return fold.fold_input(distinct_records(D.valid_events(D.validated_log(log, distinct=False))), plan)


def stock_on(rows, day):
    """Stock by the plain model over the records that had arrived by the end of a day."""
    end = START + dt.timedelta(days=day + 1)
    known = [dict(zip(schemas.ENVELOPE.names, row)) for row in rows if row[4] < end]
    return B.stock_levels(B.valid_events(known))


@pytest.mark.parametrize("rows_per_segment", [None, 40])
def test_every_day_is_the_stock_of_what_had_arrived(spark, rows_per_segment):
    rows = made_up_log()
    found = R.daily_stock_snapshots(fold_input(spark, rows, rows_per_segment), rows_per_segment is not None).collect()
    columns = ["sku", "location_id", "on_hand", "reserved", "in_transit", "version", "last_offset", "available_to_sell", "total_quantity"]
    got = {(r.stock_date, r.record_key): [r[c] for c in columns] for r in found}
    expected = {}
    for day in range(9):
        for key, stock in stock_on(rows, day).items():
            expected[(START.date() + dt.timedelta(days=day), key)] = [stock[c] for c in columns]
    assert got == expected and len(found) == len(expected)


def test_receipts_that_arrive_out_of_order(spark):
    rows = [record(1, "k:A", 2, "RECEIPT", 100), record(2, "k:A", 0, "RECEIPT", 10), record(3, "k:A", 1, "RECEIPT", 1)]
    days = R.daily_stock_snapshots(fold_input(spark, rows), False).orderBy("stock_date").collect()
    assert [r.on_hand for r in days] == [10, 11, 111]


@pytest.mark.parametrize("rows_per_segment", [None, 40])
def test_last_update_of_each_day(spark, rows_per_segment):
    rows = made_up_log(seed=4)
    found = R.coalesce_updates(fold_input(spark, rows, rows_per_segment), rows_per_segment is not None, "1 day").collect()
    arrived = {row[1]: row[4].date() for row in rows}
    changelog, _ = B.fold(B.valid_events([dict(zip(schemas.ENVELOPE.names, row)) for row in rows]))
    last = {(r["record_key"], arrived[r["last_offset"]]): (r["version"], r["on_hand"], r["reserved"], r["in_transit"], r["sku"]) for r in changelog}
    assert {(r.record_key, r.flush_start.date()): (r.version, r.on_hand, r.reserved, r.in_transit, r.sku) for r in found} == last


def test_only_keys_with_falling_arrivals_need_the_tree(spark):
    found = runs.keys_with_falling_periods(runs.summarise_runs(fold_input(spark, made_up_log()), R.X.utc_date(R.F.col("record_ts"))))
    assert {r.record_key for r in found.collect()} == {"random:A", "backfilled:A"}


def test_no_events_no_days(spark):
    assert R.daily_stock_snapshots(fold_input(spark, [(0, 1, "k:A", None, START)]), False).isEmpty()
