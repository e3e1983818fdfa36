"""Operational queries: audit trail, counters, consumer lag, error rates, retention.

Each is a grouped aggregate or a union of projections; none collects data to
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.functions import expressions as X
from stockpile.functions.sizing import broadcast_if_small
from stockpile.operators.fold import assign_segments
from stockpile.operators.segments import running_sum_in_key
from stockpile.session import checkpointed

# Retention periods of the landed topics, in milliseconds.
EVENT_LOG_RETENTION_MS = 2_592_000_000  # 30 days
DEAD_LETTER_RETENTION_MS = 604_800_000  # 7 days

ERROR_RATE_THRESHOLD = 0.02


def count_events_by_type(valid: DataFrame) -> DataFrame:
    """Processed valid events per type (keyless and out-of-range events included)."""
    return valid.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def reject_reason_summary(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per reject reason and source system (null source is its own group)."""
    return dead_letters.groupBy("reject_reason", "source_system").agg(F.count(F.lit(1)).alias("records"))


def error_rates(validated: DataFrame, threshold: float = ERROR_RATE_THRESHOLD, interval: str = "1 hour") -> DataFrame:
    """Share of rejected records per arrival-time window and source system."""
    return (
        validated.groupBy(F.window(F.col("record_ts"), interval).start.alias("window_start"), "source_system")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        )
        .withColumn("error_rate", F.col("rejected") / F.col("records"))
        .withColumn("flagged", F.col("error_rate") > threshold)
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """The latest commit per consumer group and partition (highest time, then offset)."""
    return (
        offsets.groupBy("consumer_group", "log_partition")
        .agg(F.max_by(F.struct("committed_offset", "committed_at"), F.struct("committed_at", "committed_offset")).alias("c"))
        .select("consumer_group", "log_partition", "c.committed_offset", "c.committed_at")
    )


def processing_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Unprocessed records per consumer group and partition, and the oldest one's arrival.

    ``records`` may hold landed copies. The latest commits (one row per group
    and partition) are broadcast to the log scan after a bounded size check, so
    only the unread tail of each partition is shuffled to remove copies.
    """
    commits = latest_commits(offsets)
    log = records.select("log_partition", "log_offset", "record_ts")
    positions = broadcast_if_small(commits.select("consumer_group", "log_partition", "committed_offset"))
    behind = (
        log.join(positions, "log_partition")
        .where(F.col("log_offset") > F.col("committed_offset"))
        .dropDuplicates(["consumer_group", "log_partition", "log_offset"])
    )
    lag = behind.groupBy("consumer_group", "log_partition").agg(
        F.count(F.lit(1)).alias("lag_records"), F.min("record_ts").alias("oldest_unprocessed")
    )
    return commits.join(lag, ["consumer_group", "log_partition"], "left").select(
        "consumer_group",
        "log_partition",
        "committed_offset",
        "committed_at",
        F.coalesce(F.col("lag_records"), F.lit(0).cast("bigint")).alias("lag_records"),
        "oldest_unprocessed",
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Records, keys and the hottest key's share per log partition.

    Two grouped aggregates: per (partition, key) counts and offset bounds, then
    the totals per partition. The hottest key is the least pair of negated count
    and key, so ties go to the smallest key. No window over a log partition's
    keys, which would leave one task per log partition.
    """
    per_key = records.groupBy("log_partition", "record_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("log_offset").alias("min_offset"), F.max("log_offset").alias("max_offset")
    )
    keyed = F.col("record_key").isNotNull()
    return (
        per_key.groupBy("log_partition")
        .agg(
            F.sum("n").alias("records"),
            F.count("record_key").alias("key_count"),
            F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0).cast("bigint")).alias("null_keys"),
            F.min(F.when(keyed, F.struct((-F.col("n")).alias("negated"), "record_key"))).alias("top"),
            F.min("min_offset").alias("min_offset"),
            F.max("max_offset").alias("max_offset"),
        )
        .select(
            "log_partition",
            "records",
            "key_count",
            "null_keys",
            F.col("top.record_key").alias("top_key"),
            (-F.col("top.negated") / F.col("records")).alias("top_key_share"),
            "min_offset",
            "max_offset",
        )
    )


def instant_micros(as_of: dt.datetime | str) -> int:
    """Microseconds since 1970 of an aware datetime or ISO-8601 text (naive means UTC)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    delta = as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def is_retained(as_of: dt.datetime | str, retention_ms: int, ts_col: str = "record_ts") -> Column:
    """Received at or after ``as_of`` minus the retention period."""
    return F.col(ts_col) >= F.timestamp_micros(F.lit(instant_micros(as_of) - retention_ms * 1000))


def apply_retention(df: DataFrame, as_of: dt.datetime | str, retention_ms: int, ts_col: str = "record_ts") -> DataFrame:
    """Rows received at or after ``as_of`` minus the retention period."""
    return df.where(is_retained(as_of, retention_ms, ts_col))


def audit_trail(validated: DataFrame, plan: DataFrame, segmented: bool) -> DataFrame:
    """One row per record and stage: received, rejected, failed, applied, published.

    ``validated`` has one row per log record with its decoded ``event_id`` and ``reject_reason``, and is read once.
    An event's version is the number of events applied to its key so far. ``plan`` splits hot
    keys into segments if there are any (``segmented``).
    """
    sound = F.col("reject_reason").isNull() & F.col("record_key").isNotNull()
    in_range = X.abs_quantity_in_range(F.col("quantity_delta"))
    rows = assign_segments(validated, plan).select(
        "log_partition", "log_offset", "record_key", "event_id", "reject_reason",
        (sound & in_range).cast("bigint").alias("applied"), (sound & ~in_range).alias("failed"), "segment",
    )
    # Records that are not applied do not count towards a version, so they need not lie with their key.
    aside = -1 - F.pmod(F.xxhash64("log_partition", "log_offset"), F.lit(4096))
    rows = rows.withColumn("segment", F.when(F.col("applied") == 1, F.col("segment")).otherwise(aside))
    rows = running_sum_in_key(checkpointed(rows) if segmented else rows, "applied", "version", segmented=segmented)

    def stage(name: str, reason: Column | None = None, version: Column | None = None) -> Column:
        reason, version = (F.lit(None) if value is None else value for value in (reason, version))
        return F.struct(F.lit(name).alias("stage"), reason.cast("string").alias("reject_reason"), version.cast("bigint").alias("version"))

    stages = F.array_compact(F.array(
        stage("received"),
        F.when(F.col("reject_reason").isNotNull(), stage("rejected", F.col("reject_reason"))),
        F.when(F.col("failed"), stage("failed")),
        *[F.when(F.col("applied") == 1, stage(name, version=F.col("version"))) for name in ("applied", "published")],
    ))
    staged = rows.select("log_partition", "log_offset", "record_key", "event_id", F.explode(stages).alias("s"))
    return staged.select("s.stage", "log_partition", "log_offset", "record_key", "event_id", "s.reject_reason", "s.version")
