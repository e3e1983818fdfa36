"""Removing user ids from payloads. The records are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.operators.erase import erase_user_ids


def test_ids_are_looked_for_once(spark):
    arrived = dt.datetime(2026, 2, 2)
    records = spark.createDataFrame(
        [(0, i, "A:s", f'{{"userId":"u-{i}"}}', arrived) for i in range(4)],
        "log_partition int, log_offset long, record_key string, value string, record_ts timestamp",
    ).select(*schemas.ENVELOPE_COLUMNS)
    asked = spark.sparkContext.accumulator(0)

    def listed(number):
        asked.add(1)
        return f"u-{number}"

    ids = spark.range(2).repartition(1).select(F.udf(listed, "string").asNondeterministic()("id").alias("user_id"))
    values = {r["log_offset"]: r["value"] for r in erase_user_ids(records, ids).collect()}
    assert values == {0: '{"userId":null}', 1: '{"userId":null}', 2: '{"userId":"u-2"}', 3: '{"userId":"u-3"}'}
    assert asked.value == 2
