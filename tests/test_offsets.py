"""Progress through logs whose partitions number their records independently."""

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import data_dir
from stockpile import schemas
from stockpile.plans import table_jobs as J
from stockpile.plans import table_queries as Q
from stockpile.published import PublishedTables
from stockpile.sources import offsets as O

NOON = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)


def record(partition, offset, sku, delta):
    """A made-up receipt of ``delta`` units."""
    event = {"eventId": f"{partition}-{offset}", "eventType": "RECEIPT", "sku": sku, "locationId": "WH-1", "quantityDelta": delta}
    return partition, offset, f"{sku}:WH-1", NOON, json.dumps(event)


def log_of(spark, *records):
    return spark.createDataFrame(records, "log_partition int, log_offset long, record_key string, record_ts timestamp, value string")


def on_hand(tables):
    return {row.sku: row.on_hand for row in tables.read("stock_levels", schemas.STOCK).collect()}


def test_a_short_partition_is_not_left_behind(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "tables"))
    first = [record(0, 1000, "A", 5), record(1, 3, "B", 7)]
    J.advance_stock(tables, log_of(spark, *first))
    later = [*first, record(1, 4, "B", 1), record(0, 1001, "A", 2), record(2, 0, "C", 9), (1, 5, "B:WH-1", NOON, "broken")]
    J.advance_stock(tables, log_of(spark, *later))
    assert on_hand(tables) == {"A": 7, "B": 8, "C": 9}
    assert tables.current().facts[J.COVERED] == {"0": 1001, "1": 5, "2": 0}
    J.route_dead_letters(tables, log_of(spark, *later))
    assert [(r.log_partition, r.log_offset) for r in J.dead_letters(tables).collect()] == [(1, 5)]


def test_ranges_of_offsets_cover_every_record_once(spark):
    log = log_of(spark, *[record(p, o, "A", 1) for p, o in [(0, 0), (0, 1), (0, 9), (1, 500), (1, 501), (1, 502), (3, 7)]])
    seen, ranges = {}, []
    while end := O.next_offsets(new := O.records_after(log, seen), 2):
        ranges.append(sorted((r.log_partition, r.log_offset) for r in O.records_through(new, end).collect()))
        seen = O.furthest(seen, end)
    assert ranges == [[(0, 0), (0, 1), (1, 500), (1, 501), (3, 7)], [(0, 9), (1, 502)]]
    assert O.next_offsets(log.where("false")) == {} and O.records_through(log, {}).isEmpty()


def test_files_behind_every_partition_are_skipped(spark, tmp_path):
    log_of(spark, record(0, 10, "A", 1), record(1, 20, "B", 1)).write.parquet(str(tmp_path / "log"))
    plan = O.records_after(spark.read.parquet(str(tmp_path / "log")), {"0": 10, "1": 15})._jdf.queryExecution().toString()
    assert "GreaterThan(log_offset,10)" in plan.split("PushedFilters")[1]


def test_a_topic_is_read_from_where_the_last_run_stopped():
    options = O.resume_options("events", {"0": 41, "2": 7}, partitions=3)
    assert json.loads(options["startingOffsets"]) == {"events": {"0": 42, "1": -2, "2": 8}}


def test_a_backlog_in_ranges_gives_the_same_stock(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "tables"))
    log = spark.read.parquet(f"{data_dir('odd')}/event_log.parquet").where(F.col("log_partition") < 3)
    J.catch_up(tables, log, at_most=900_000)
    assert tables.current().number == 2
    whole = PublishedTables(spark, str(tmp_path / "whole"))
    J.advance_stock(whole, log)
    rows = [sorted(map(tuple, t.read("stock_levels", schemas.STOCK).collect())) for t in (tables, whole)]
    assert rows[0] == rows[1] != []
    assert J.dead_letters(tables).count() == J.dead_letters(whole).count() > 0
    expected = Q.stock_levels(spark, data_dir("odd")).select(*schemas.STOCK_COLUMNS)
    assert sorted(map(tuple, Q.stock_catch_up(spark, data_dir("odd")).collect())) == sorted(map(tuple, expected.collect()))
