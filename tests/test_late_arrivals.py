"""Streams over made-up log records that land late or twice, in separate micro-batches."""

import datetime as dt

from stockpile.streaming import jobs

SCHEMA = "log_partition int, log_offset bigint, record_key string, value string, record_ts timestamp"


def test_late_rejects_and_later_copies(spark, tmp_path):
    now = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    first = (0, 1, "k", "{bad", now)
    late = (1, 7, "k", "{worse", now - dt.timedelta(days=60))
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    for records in ([first], [late], [first, late]):
        spark.createDataFrame(records, SCHEMA).coalesce(1).write.mode("append").parquet(log)
        rejects = jobs.dead_letter_stream(jobs.read_log_stream(spark, log))
        jobs.start_file_sink(rejects, out, str(tmp_path / "checkpoint")).awaitTermination()
    found = spark.read.parquet(out).select("log_partition", "log_offset").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (1, 7)]
