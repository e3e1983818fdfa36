"""Ordered per-key computations that stay balanced on hot keys.

A window ``partitionBy(record_key)`` sends all of a key's rows to one task. The
helpers here work on rows that carry a ``segment`` column (see
``fold.assign_segments``): they evaluate the window within each
``(record_key, segment)`` and carry what crosses a segment boundary through a
small per-segment summary, so a hot key is spread over as many tasks as it has
segments and the result is the same as an unsegmented window. The input is
repartitioned by ``(key, segment)`` once and both the row-level window and
the segment summary read that one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("log_offset", "log_partition")
_UNBOUNDED = Window.unboundedPreceding


def _within(key: str) -> Window:
    return Window.partitionBy(key, "segment").orderBy(*ORDER)


def _across(key: str) -> Window:
    return Window.partitionBy(key).orderBy("segment")


def previous_in_key(df: DataFrame, columns: list[str], key: str = "record_key") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the key's previous row.

    Rows are ordered by ``log_offset`` then ``log_partition``. The first row of a
    key gets nulls. The first row of a later segment takes the last row of the
    nearest earlier segment of its key.
    """
    w = _within(key)
    order = F.struct(*[F.col(c) for c in ORDER])
    df = df.repartition(key, "segment")
    with_lag = df.withColumn("_seg_row", F.row_number().over(w))
    for c in columns:
        with_lag = with_lag.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = df.groupBy(key, "segment").agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(_across(key))).select(key, "segment", "_carry")
    joined = with_lag.join(carried, [key, "segment"], "left")
    for c in columns:
        joined = joined.withColumn(
            f"prev_{c}",
            F.when(F.col("_seg_row") == 1, F.col("_carry")[c]).otherwise(F.col(f"prev_{c}")),
        )
    return joined.drop("_seg_row", "_carry")


def running_sum_in_key(df: DataFrame, column: str, name: str, key: str = "record_key", segmented: bool = True) -> DataFrame:
    """Add ``name``: the running sum of ``column`` over the key's rows so far (inclusive).

    Without ``segmented`` no key may have more than one segment that counts; then one scan does all.
    """
    w = _within(key)
    if not segmented:
        return df.withColumn(name, F.sum(column).over(w.rowsBetween(_UNBOUNDED, Window.currentRow)))
    df = df.repartition(key, "segment")
    inside = df.withColumn("_inside", F.sum(column).over(w.rowsBetween(_UNBOUNDED, Window.currentRow)))
    totals = df.groupBy(key, "segment").agg(F.sum(column).alias("_total"))
    before = totals.withColumn(
        "_before", F.coalesce(F.sum("_total").over(_across(key).rowsBetween(_UNBOUNDED, -1)), F.lit(0))
    ).select(key, "segment", "_before")
    return (
        inside.join(before, [key, "segment"], "left")
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_inside", "_before")
    )
