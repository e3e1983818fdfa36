"""The stock fold and its variants against the plain-Python model."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import brute_force as B
from conftest import data_dir
from stockpile import schemas
from stockpile.operators import fold
from stockpile.operators.encode import encode_stock_records
from stockpile.plans import jobs
from stockpile.plans import table_queries as Q
from stockpile.plans.inventory import Inventory

STOCK_FIELDS = [c for c in schemas.STOCK_COLUMNS if c != "record_key"]


def utc(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    return v


def as_dicts(rows, key):
    return {key(r): {k: utc(v) for k, v in r.asDict().items()} for r in rows}


def assert_same(got: dict, expected: dict, fields):
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        for f in fields:
            assert g[f] == utc(e[f]), (k, f, g[f], e[f])


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request, spark):
    d = data_dir(request.param)
    raw = B.read_rows(f"{d}/event_log.parquet")
    return d, raw, B.valid_events(raw)


def test_stock_levels_match_model(spark, dataset):
    d, _, valid = dataset
    got = as_dicts(Q.stock_levels(spark, d).collect(), lambda r: r["record_key"])
    assert_same(got, B.stock_levels(valid), STOCK_FIELDS)


def test_segmented_fold_equals_unsegmented(spark, dataset):
    d, _, _ = dataset
    inv = Inventory(spark, d)
    plain = as_dicts(inv.stock_levels().collect(), lambda r: r["record_key"])
    plan = fold.plan_segments(inv.raw_records(), rows_per_segment=40)
    assert plan.count() > 1
    split = Inventory(spark, d, segment_plan=plan)
    assert as_dicts(split.stock_levels().collect(), lambda r: r["record_key"]) == plain
    changelog = as_dicts(split.changelog().collect(), lambda r: (r["record_key"], r["version"]))
    expected = as_dicts(inv.changelog().collect(), lambda r: (r["record_key"], r["version"]))
    assert changelog == expected


def test_changelog_matches_model(spark, dataset):
    d, _, valid = dataset
    log, _ = B.fold(valid)
    expected = {(r["record_key"], r["version"]): r for r in log}
    got = as_dicts(Q.stock_changelog(spark, d).collect(), lambda r: (r["record_key"], r["version"]))
    assert_same(got, expected, STOCK_FIELDS)


def test_changelog_last_version_is_stock_level(spark):
    d = data_dir("odd")
    inv = Inventory(spark, d)
    last = inv.changelog().groupBy("record_key").agg(F.max_by(F.struct(*STOCK_FIELDS), "version").alias("r"))
    last = as_dicts(last.select("record_key", "r.*").collect(), lambda r: r["record_key"])
    assert last == as_dicts(inv.stock_levels().collect(), lambda r: r["record_key"])


def test_deduped_stock_matches_model(spark, dataset):
    d, _, valid = dataset
    got = as_dicts(Q.stock_levels_deduped(spark, d).collect(), lambda r: r["record_key"])
    assert_same(got, B.stock_levels(B.dedup(valid)), STOCK_FIELDS)


def test_stock_as_of_time_matches_model(spark, dataset):
    d, _, valid = dataset
    t = dt.datetime(2026, 2, 17, tzinfo=dt.timezone.utc)
    early = [e for e in valid if utc(e["record_ts"]) <= t]
    got = as_dicts(Q.stock_as_of_time(spark, d).collect(), lambda r: r["record_key"])
    assert_same(got, B.stock_levels(early), STOCK_FIELDS)


def test_snapshot_upsert_matches_model(spark, dataset):
    d, _, valid = dataset
    snap_rows = B.read_rows(f"{d}/stock_snapshot.parquet")
    snapshot = {r["record_key"]: dict(r) for r in snap_rows}
    new = [e for e in valid if e["record_key"] not in snapshot or e["log_offset"] > snapshot[e["record_key"]]["last_offset"]]
    expected = B.stock_levels(new, initial=snapshot)
    for k, s in snapshot.items():
        expected.setdefault(k, dict(s))
    got = as_dicts(Q.snapshot_upsert(spark, d).collect(), lambda r: r["record_key"])
    assert_same(got, expected, STOCK_FIELDS)


def test_sync_batch_equals_stock_levels(spark):
    d = data_dir("odd")
    got = as_dicts(Q.stock_sync_batch(spark, d).collect(), lambda r: r["record_key"])
    assert got == as_dicts(Q.stock_levels(spark, d).collect(), lambda r: r["record_key"])


def test_counters_never_negative_and_clipping_law(spark):
    d = data_dir("odd")
    inv = Inventory(spark, d)
    details = inv.changelog(details=True)
    assert details.where("on_hand < 0 or reserved < 0 or in_transit < 0").count() == 0
    sums = details.groupBy("record_key").agg(
        *[F.sum(f"d_{c}").alias(f"d_{c}") for c in fold.COUNTERS],
        *[F.sum(f"clipped_{c}").alias(f"c_{c}") for c in fold.COUNTERS],
    )
    joined = sums.join(inv.stock_levels(), "record_key")
    for c in fold.COUNTERS:
        assert joined.where(F.col(c) != F.col(f"d_{c}") + F.col(f"c_{c}")).count() == 0


# Golden cases: one key each, events in arrival order.
GOLDEN = [
    ("G1", [("RECEIPT", 100)], (100, 0, 0, 1)),
    ("G2", [("RECEIPT", 100), ("SALE", -1), ("SALE", 1)], (98, 0, 0, 3)),
    ("G3", [("SALE", 5), ("RECEIPT", 10)], (10, 0, 0, 2)),
    ("G4", [("RECEIPT", 10), ("SALE", 5)], (5, 0, 0, 2)),
    ("G5", [("RECEIPT", 10), ("RESERVATION", 4), ("FULFILLMENT", 3), ("RELEASE", 1)], (7, 0, 0, 4)),
    ("G6", [("RECEIPT", 2), ("RESERVATION", 5)], (0, 5, 0, 2)),
    ("G7", [("RECEIPT", 2), ("RESERVATION", 5), ("RELEASE", 5)], (5, 0, 0, 3)),
    ("G8", [("RELEASE", 3)], (3, 0, 0, 1)),
    ("G9", [("TRANSFER_IN", 7)], (7, 0, 0, 1)),
    ("G10", [("RECEIPT", 10), ("TRANSFER_IN", -4)], (6, 0, 4, 2)),
    ("G11", [("RECEIPT", 10), ("TRANSFER_IN", -4), ("TRANSFER_IN", 3)], (9, 0, 1, 3)),
    ("G12", [("RECEIPT", 10), ("TRANSFER_OUT", -3), ("TRANSFER_OUT", 3)], (4, 0, 0, 3)),
    ("G13", [("RECEIPT", 10), ("ADJUSTMENT", -15), ("RETURN", 2)], (2, 0, 0, 3)),
    ("G14", [("RECEIPT", 10), ("RETURN", -2), ("RECEIPT", -3)], (5, 0, 0, 3)),
    ("G15", [("RECEIPT", 10), ("FULFILLMENT", 4)], (10, 0, 0, 2)),
    ("G16", [("SALE", 0)], (0, 0, 0, 1)),
]


def golden_events(spark):
    rows = []
    offset = 0
    base = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    for case, events, _ in GOLDEN:
        for event_type, q in events:
            offset += 1
            rows.append((0, offset, f"{case}:here", base + dt.timedelta(seconds=offset), f"E{offset}", event_type, case, "here", q))
    schema = "log_partition int, log_offset bigint, record_key string, event_ts timestamp, event_id string, event_type string, sku string, location_id string, quantity_delta bigint"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("segment_rows", [None, 1])
def test_golden_cases(spark, segment_rows):
    events = golden_events(spark)
    plan = None
    if segment_rows:
        plan = fold.plan_segments(events, rows_per_segment=segment_rows)
    stock = fold.stock_levels(fold.fold_input(events, plan))
    got = {r["sku"]: (r["on_hand"], r["reserved"], r["in_transit"], r["version"]) for r in stock.collect()}
    assert got == {case: expected for case, _, expected in GOLDEN}


def test_resume_from_topic_matches_model(spark):
    d = data_dir("odd")
    topic = B.read_rows(f"{d}/stock_topic.parquet")
    usable = {}
    for r in topic:
        if r["value"] is not None:
            try:
                o = json.loads(r["value"])
            except ValueError:
                continue
            if not isinstance(o, dict):
                continue
        k = r["record_key"]
        if k not in usable or (r["log_offset"], r["log_partition"]) > (usable[k]["log_offset"], usable[k]["log_partition"]):
            usable[k] = r
    initial = {}
    for k, r in usable.items():
        if r["value"] is None:
            continue
        o = json.loads(r["value"])
        initial[k] = {"sku": o["sku"], "location_id": o["locationId"], "on_hand": o["onHand"], "reserved": o["reserved"],
                      "in_transit": o["inTransit"], "version": o["version"], "last_offset": None, "last_updated": None}
    commits = {}
    for c in B.read_rows(f"{d}/consumer_offsets.parquet"):
        if c["consumer_group"] != "stock-levels-app":
            continue
        p = c["log_partition"]
        if p not in commits or (c["committed_at"], c["committed_offset"]) > commits[p][0]:
            commits[p] = ((c["committed_at"], c["committed_offset"]), c["committed_offset"])
    valid = B.valid_events(B.read_rows(f"{d}/event_log.parquet"))
    pending, number = [], collections.Counter()
    for e in sorted(B.applicable(valid), key=lambda e: (e["log_offset"], e["log_partition"])):
        key = e["record_key"]
        number[key] += 1  # a recovered record holds as many events as its version says
        after_commit = e["log_partition"] not in commits or e["log_offset"] > commits[e["log_partition"]][1]
        if number[key] > initial[key]["version"] if key in initial else after_commit:
            pending.append(e)
    expected = B.stock_levels(pending, initial=initial)
    for k, s in initial.items():
        expected.setdefault(k, dict(s, record_key=k))
    got = as_dicts(Q.resume_from_topic(spark, d).collect(), lambda r: r["record_key"])
    fields = ["sku", "location_id", "on_hand", "reserved", "in_transit", "version", "last_offset"]
    assert_same(got, expected, fields)


@pytest.mark.parametrize("committed", [0.2, 0.9])  # commits behind what was published, and ahead of it
def test_a_resumed_job_counts_every_event_once(spark, tmp_path, committed):
    d = data_dir("odd")
    changelog = Q.stock_changelog(spark, d)
    end = changelog.agg(F.max("last_offset")).first()[0]
    published = encode_stock_records(changelog.where(F.col("last_offset") <= end // 2), keep=("last_offset",))
    topic = published.select(F.lit(0).alias("log_partition"), F.col("last_offset").alias("log_offset"), "record_key", "value", F.current_timestamp().alias("record_ts"))
    topic.write.parquet(str(tmp_path / "topic"))
    commits = [("app", p, int(end * committed), dt.datetime(2026, 3, 1)) for p in range(12)]
    spark.createDataFrame(commits, schemas.CONSUMER_OFFSETS).write.parquet(str(tmp_path / "commits"))
    resumed = jobs.resume_from_topic(spark, str(tmp_path / "topic"), f"{d}/event_log.parquet", str(tmp_path / "commits"), "app")
    columns = ["record_key", "on_hand", "reserved", "in_transit", "version", "last_updated"]
    held = topic.select("record_key").distinct()
    expected = Q.stock_levels(spark, d).join(held, "record_key").select(columns)
    assert sorted(map(tuple, resumed.join(held, "record_key").select(columns).collect())) == sorted(map(tuple, expected.collect()))
