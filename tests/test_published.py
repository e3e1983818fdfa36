"""Tables that jobs replace while readers follow them."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stockpile import schemas
from stockpile.operators.erase import erase_user_ids
from stockpile.plans import table_jobs as J
from stockpile.plans import table_queries as Q
from stockpile.published import PublishedMeanwhile, PublishedTables
from stockpile.sources.event_log import log_records, to_topic_columns
from stockpile.sources.tables import read_log_records

DAY = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def tables(spark, tmp_path):
    return PublishedTables(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="module")
def log(spark):
    return read_log_records(spark, f"{data_dir('odd')}/event_log.parquet").cache()


def test_runs_advance_the_stock_table(spark, tables, log):
    end = log.agg(F.max("log_offset")).first()[0]
    for start, through in ((-1, end // 5), (end // 5, end // 2)):
        J.advance_stock(tables, log.where(F.col("log_offset") > start), through)  # older records have left the log
    seen = tables.current()
    tables.write("stock_levels", log.limit(3))  # a run that stopped before it published
    assert J.advance_stock(tables, log, end // 2) == seen
    J.advance_stock(tables, log)
    J.advance_stock(tables, log)
    assert rows_of(tables.read("stock_levels", schemas.STOCK)) == rows_of(Q.stock_levels(spark, data_dir("odd")).select(*schemas.STOCK_COLUMNS))
    assert rows_of(J.dead_letters(tables)) == rows_of(Q.dead_letter_routing(spark, data_dir("odd")))
    J.route_dead_letters(tables, log)
    assert rows_of(J.stock_of_sku(tables, "SKU-42")) == rows_of(Q.lookup_stock_by_sku(spark, data_dir("odd")).select(*schemas.STOCK_COLUMNS))
    assert tables.read("stock_levels", schemas.STOCK, seen).count() < tables.read("stock_levels", schemas.STOCK).count()


def test_dead_letters_are_added_once(tables, log):
    J.route_dead_letters(tables, log.where("log_offset < 500"))
    J.route_dead_letters(tables, log)
    once = J.dead_letters(tables).count()
    J.route_dead_letters(tables, log)
    J.advance_stock(tables, log)
    letters = J.dead_letters(tables)
    assert letters.count() == once == letters.dropDuplicates(["log_partition", "log_offset"]).count() > 0


def test_the_second_upsert_starts_from_the_first(spark, tables, log):
    path = f"{data_dir('odd')}/stock_snapshot.parquet"
    tables.publish(tables.current(), {"stock_snapshot": [path]})
    half = log.agg(F.max("log_offset")).first()[0] // 2
    J.upsert_snapshot(tables, log.where(F.col("log_offset") <= half))
    J.upsert_snapshot(tables, log.where(F.col("log_offset") > half))
    assert rows_of(tables.read("stock_snapshot", schemas.STOCK)) == rows_of(Q.snapshot_upsert(spark, data_dir("odd")))


def test_of_two_jobs_only_the_first_publishes(spark, tables):
    base = tables.current()
    tables.publish(base, {"a": ["x"]}, through=1)
    with pytest.raises(PublishedMeanwhile):
        tables.publish(base, {"a": ["y"]})
    assert tables.current().folders == {"a": ["x"]} and tables.current().facts == {"through": 1}
    assert tables.read("unknown", schemas.STOCK).isEmpty()


def test_expired_records_are_gone_for_readers(spark, tables, log):
    d = data_dir("odd")
    names = ["wms_movements", "pos_tickets", "ecom_messages", "event_log", "stock_topic"]
    tables.publish(tables.current(), {name: [f"{d}/{name}.parquet"] for name in names})
    as_of = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
    first = {r.topic: r for r in J.keep_house(tables, as_of).collect()}
    for topic in J.TOPICS:
        table = tables.read(topic.table, topic.schema)
        report = first[topic.name]
        assert (report.rows_after, report.retention_days) == (table.count(), topic.days)
        if topic.table == "dead_letters":
            assert report.rows_before == Q.dead_letter_routing(spark, d).count()
        else:
            before = spark.read.parquet(f"{d}/{topic.table}.parquet")
            assert report.rows_before == before.count()
            expected = Q.compact_latest(spark, d) if topic.days is None else before.where(F.col(topic.received) >= F.lit(as_of - dt.timedelta(days=topic.days)))
            columns = topic.schema.names
            assert rows_of(table.select(*columns)) == rows_of(expected.select(*columns))
            assert report.oldest_kept == table.agg(F.min(topic.received)).first()[0]
    again = J.keep_house(tables, as_of).collect()
    assert all(r.rows_before == r.rows_after == first[r.topic].rows_after for r in again)
    # Stock still holds what the expired records did.
    assert rows_of(tables.read("stock_levels", schemas.STOCK)) == rows_of(Q.stock_levels(spark, d))


# Made-up payloads: the listed people are ann, o"neil and b\E.
PAYLOADS = [
    ('{"userId":"ann","n":1.50, "x":[1]}', '{"userId":null,"n":1.50, "x":[1]}'),
    ('{"userId" : "ann","userId":"bob"', '{"userId" : null,"userId":"bob"'),
    ('{"userId":"anna","reason":"ann"}', None),
    ('{"userId":"Ann"}', None),
    ('{"userId":"\\u0061nn"}', '{"userId":null}'),
    ('{"userId":"o\\"neil","meta":{"userId":"ann"}}', '{"userId":null,"meta":{"userId":null}}'),
    ('{"reason":"\\"userId\\":\\"ann\\""}', None),
    ('{"userId":"b\\\\E"}', '{"userId":null}'),
    ('{"userId":"ann', None),
    ("", None),
    (None, None),
    ('{"userId":null}', None),
]


def test_only_listed_user_ids_are_erased(spark):
    rows = [(0, i, "k", value, DAY) for i, (value, _) in enumerate(PAYLOADS)]
    people = spark.createDataFrame([("ann",), ('o"neil',), ("b\\E",), (None,)], "user_id string")
    log = spark.createDataFrame(rows, schemas.ENVELOPE)
    cleaned = erase_user_ids(log, people)
    assert [r.value for r in cleaned.orderBy("log_offset").collect()] == [value if new is None else new for value, new in PAYLOADS]
    assert rows_of(erase_user_ids(cleaned, people)) == rows_of(cleaned)
    decoded = erase_user_ids(log.withColumn("user_id", F.lit("ann")), people)
    assert {r.log_offset for r in decoded.where("user_id is null").collect()} == {0, 1, 4, 5, 7}


def test_erasure_leaves_stock_and_reject_reasons(spark, tmp_path, log):
    d = data_dir("odd")
    cleaned = Q.erase_user_ids(spark, d)
    cleaned.write.parquet(str(tmp_path / "event_log.parquet"))
    assert rows_of(Q.stock_levels(spark, str(tmp_path))) == rows_of(Q.stock_levels(spark, d))
    reasons = [rows_of(Q.validate_events(spark, folder).select("log_partition", "log_offset", "reject_reason")) for folder in (d, str(tmp_path))]
    assert reasons[0] == reasons[1]
    people = {r.user_id for r in Q.valid_events(spark, d).where("event_type = 'FULFILLMENT'").select("user_id").distinct().collect()} - {None}
    written = {json.loads(f'"{text}"') for r in cleaned.collect() for text in re.findall(r'"userId"\s*:\s*"((?:[^"\\]|\\.)*)"', r.value or "")}
    assert people and not people & written


def test_a_topic_is_read_by_its_options(spark, tmp_path, log):
    # A folder with the columns of a topic stands in for a broker.
    path = str(tmp_path / "topic")
    extra = {"partition": F.col("log_partition"), "offset": F.col("log_offset"), "timestamp": F.col("record_ts"), "topic": F.lit("t")}
    log.select(F.col("record_key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *[c.alias(n) for n, c in extra.items()]).write.parquet(path)
    read = log_records(spark, {"source": "parquet", "path": path})
    assert rows_of(read.select(*schemas.ENVELOPE_COLUMNS)) == rows_of(log.select(*schemas.ENVELOPE_COLUMNS))
    assert to_topic_columns(read).columns == ["key", "value"]


def test_small_changes_rewrite_few_buckets(spark, tables, log):
    J.apply_micro_batch(tables, log, 0, "log")
    first = tables.current()
    assert J.apply_micro_batch(tables, log, 0, "log") == first  # the same micro-batch again
    end = log.agg(F.max("log_offset")).first()[0]
    # Made-up events: one for a new key, and a copy of everything that has been applied.
    value = '{"eventId":"x","eventType":"RECEIPT","sku":"new","locationId":"A","quantityDelta":7}'
    J.apply_micro_batch(tables, spark.createDataFrame([(0, end + 1, "new:A", value, DAY)], schemas.ENVELOPE), 1, "log")
    second = tables.current()
    assert len(set(second.folders["stock_levels"]) - set(first.folders["stock_levels"])) == 1
    J.apply_micro_batch(tables, log, 2, "log")
    stock = tables.read("stock_levels", schemas.STOCK)
    assert stock.where("record_key = 'new:A'").first().on_hand == 7
    expected = Q.stock_levels(spark, data_dir("odd")).select(*schemas.STOCK_COLUMNS)
    assert rows_of(stock.where("record_key <> 'new:A'").select(*schemas.STOCK_COLUMNS)) == rows_of(expected)
    assert J.dead_letters(tables).count() == Q.dead_letter_routing(spark, data_dir("odd")).count()
