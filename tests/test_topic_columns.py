"""Records between a topic's binary columns and the log's, and times as text in any session zone."""

import datetime as dt

from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.functions.expressions import iso_utc_micros
from stockpile.sources.event_log import from_topic_columns, to_topic_columns


def test_binary_keys_and_values_round_trip(spark):
    at = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(b"SKU-1:L\xc3\xa9on", b'{"a": 1}', 3, 7, at, "inventory"), (None, None, 0, 8, at, "inventory")]
    topic = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp, topic string")
    records = from_topic_columns(topic)
    assert records.columns == schemas.ENVELOPE_COLUMNS
    assert {f.name: f.dataType for f in records.schema} == {f.name: f.dataType for f in schemas.ENVELOPE}
    assert [(r.log_partition, r.log_offset, r.record_key) for r in records.collect()] == [(3, 7, "SKU-1:Léon"), (0, 8, None)]
    back = [(r.key and bytes(r.key), r.value and bytes(r.value)) for r in to_topic_columns(records).collect()]
    assert back == [row[:2] for row in rows]


def test_times_are_written_in_utc_where_the_session_skips_an_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = spark.createDataFrame([(1772937000123456,), (None,)], "m long")  # 8 March 2026, 02:30 UTC
        texts = [r[0] for r in micros.select(iso_utc_micros(F.timestamp_micros("m"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ["2026-03-08T02:30:00.123456Z", None]
