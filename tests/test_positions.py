"""Log positions that a stream remembers as ranges."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.streaming import jobs
from stockpile.streaming.positions import covered, extended


def test_ranges_hold_exactly_what_was_added():
    draw, first, last, known = random.Random(1), np.empty(0, np.int64), np.empty(0, np.int64), set()
    for _ in range(40):
        offsets = np.array(sorted({draw.randrange(300) for _ in range(draw.randint(1, 30))}))
        assert covered(first, last, offsets).tolist() == [o in known for o in offsets.tolist()]
        first, last = extended(first, last, offsets[~covered(first, last, offsets)])
        known |= set(offsets.tolist())
        assert {o for a, b in zip(first, last) for o in range(a, b + 1)} == known
        assert (first[1:] > last[:-1] + 1).all()


def test_state_stays_flat_over_a_log_without_gaps(spark, tmp_path):
    log, out, checkpoint = (str(tmp_path / name) for name in ("log", "positions", "checkpoint"))
    sizes = []
    for start in (0, 300, 600):
        # Every batch lands the last hundred records of the one before again.
        rows = [(p, o, "k", None, dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)) for p in (0, 1) for o in range(max(0, start - 100), start + 300)]
        random.Random(start).shuffle(rows)
        spark.createDataFrame(rows, schemas.ENVELOPE).repartition(2).write.mode("append").parquet(log)
        jobs.start_file_sink(jobs.log_positions(jobs.read_log_stream(spark, log)), out, checkpoint).awaitTermination()
        state = spark.read.format("statestore").option("stateVarName", "ranges").load(checkpoint)
        sizes.append(state.select(F.size("value.first").alias("n")).agg(F.sum("n")).first()[0])
    assert sizes == [2, 2, 2]
    passed = spark.read.parquet(out)
    assert passed.count() == passed.distinct().count() == 2 * 900


def test_a_sparse_log_has_few_groups(spark, tmp_path):
    log, out, checkpoint = (str(tmp_path / name) for name in ("log", "positions", "checkpoint"))
    rows = [(0, o * 100_000, "k", None, dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)) for o in range(10)]
    spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(log)
    jobs.start_file_sink(jobs.log_positions(jobs.read_log_stream(spark, log)), out, checkpoint).awaitTermination()
    assert spark.read.parquet(out).count() == 10
    assert spark.read.format("statestore").option("stateVarName", "ranges").load(checkpoint).count() == 1
