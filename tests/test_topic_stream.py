"""Current stock kept from a made-up stock-level topic whose records arrive out of order."""

import datetime as dt

from stockpile import schemas
from stockpile.published import PublishedTables
from stockpile.streaming import jobs

NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def record(offset, key, on_hand):
    value = None if on_hand is None else f'{{"sku": "{key}", "onHand": {on_hand}, "version": {offset}}}'
    return (0, offset, key, value, NOW)


def test_deleted_keys_return_only_with_newer_records(spark, tmp_path):
    topic, tables = str(tmp_path / "topic"), PublishedTables(spark, str(tmp_path / "tables"))
    schema = "log_partition int, log_offset bigint, record_key string, value string, record_ts timestamp"
    batches = [
        ([record(5, "a", 50), record(6, "b", None), record(4, "c", 4)], {"a": 50, "c": 4}),
        ([record(2, "a", 20), record(3, "b", 30), record(7, "c", '"bad"')], {"a": 50, "c": 4}),
        ([record(8, "b", 80), record(9, "a", None)], {"b": 80, "c": 4}),
    ]
    for records, expected in batches:
        spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(topic)
        jobs.start_current_stock(jobs.read_log_stream(spark, topic), tables, str(tmp_path / "checkpoint")).awaitTermination()
        stock = jobs.topic_stock(tables)
        assert stock.columns == schemas.STOCK_COLUMNS
        assert sorted((r.record_key, r.on_hand) for r in stock.collect()) == sorted(expected.items())
