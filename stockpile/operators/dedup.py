"""Idempotence on event id and duplicate reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_events(valid: DataFrame) -> DataFrame:
    """Keep the first arrival of each ``(record_key, event_id)``.

    First means lowest ``log_offset``, then lowest ``log_partition``; ids and
    keys compare exactly. Rows without a key are not part of any fold and are
    left out. The earliest row is a grouped ``min`` over a struct led by the
    log position, which is combined map-side, so an id redelivered any number
    of times costs one partial row per input split. Applying it twice changes
    nothing.
    """
    others = [c for c in valid.columns if c not in ("record_key", "event_id", "log_offset", "log_partition")]
    first = F.min(F.struct("log_offset", "log_partition", *others)).alias("_first")
    return (
        valid.where(F.col("record_key").isNotNull())
        .groupBy("record_key", "event_id")
        .agg(first)
        .select("record_key", "event_id", "_first.*")
        .select(*valid.columns)
    )


def duplicate_event_report(valid_with_value: DataFrame) -> DataFrame:
    """Event ids delivered more than once under a key.

    Input rows must be one per log record and carry the raw ``value``.
    ``same_payload`` is true when every delivery's payload is byte-identical
    (min equals max, which avoids a distinct count).
    """
    return (
        valid_with_value.where(F.col("record_key").isNotNull())
        .groupBy("record_key", "event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            (F.min("value") == F.max("value")).alias("same_payload"),
        )
        .where(F.col("copies") >= 2)
    )
