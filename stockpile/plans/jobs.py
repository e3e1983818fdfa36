"""End-to-end batch jobs that read landed tables and write their outputs.

Every job takes its input and output locations as arguments, writes each run
into a new ``run=<id>`` folder below its output root (see ``stockpile.sinks``)
and returns the folders it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile import sinks
from stockpile.functions import expressions as X
from stockpile.functions.sizing import broadcast_if_small
from stockpile.operators import channels as C
from stockpile.operators import decode as D
from stockpile.operators import fold
from stockpile.operators.encode import encode_stock_records
from stockpile.operators.segments import running_sum_in_key
from stockpile.operators.topic import state_recovery
from stockpile.plans.monitoring import latest_commits
from stockpile.session import checkpointed
from stockpile.sources import tables
from stockpile.sources.tables import distinct_records


@dataclass
class BatchRun:
    run_dir: str
    stock_levels: str
    dead_letters: str
    skipped: str


def stock_sync_batch(spark: SparkSession, event_log_path: str, output_root: str, plan: DataFrame | None = None) -> BatchRun:
    """Read, decode, validate, fold and write current stock levels per key.

    Outputs below ``<output_root>/run=<id>/``: ``stock_levels`` (one row per
    key), ``dead_letters`` (each rejected record once, with raw payload and
    reason) and ``skipped`` (valid events whose quantity is out of range). The
    log is decoded once, into ``validated``, which the three outputs read;
    only rejected records keep their payload there. Landed copies are dropped
    from each output by an aggregate that combines map-side, after its filter.
    """
    run = sinks.run_dir(output_root, sinks.new_run_id())
    log = tables.read_log_records(spark, event_log_path)
    checked = D.validate_events(D.decode_events(tables.spread_input(log), keep_value=True), keep_value=True)
    slim = checked.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    validated = spark.read.schema(slim.schema).parquet(sinks.write_parquet(slim, f"{run}/validated"))

    sinks.write_parquet(distinct_records(D.dead_letters(validated)), f"{run}/dead_letters")
    valid = D.valid_events(validated)
    sinks.write_parquet(distinct_records(D.skip_failed_events(valid)), f"{run}/skipped")
    if plan is None:
        plan = fold.plan_segments(log)
    sinks.write_parquet(fold.stock_levels(fold.fold_input(distinct_records(valid), plan)), f"{run}/stock_levels")
    return BatchRun(run, f"{run}/stock_levels", f"{run}/dead_letters", f"{run}/skipped")


def publish_stock_levels(changelog: DataFrame, publish_root: str) -> str:
    """Write every stock update as a keyed JSON record (never a tombstone)."""
    published = encode_stock_records(changelog, keep=("version",)).where(F.col("value").isNotNull())
    path = sinks.run_dir(publish_root, sinks.new_run_id())
    return sinks.write_parquet(published, path)


def merge_channels_to_log(spark: SparkSession, base_dir: str, output_root: str) -> str:
    """Write the merged canonical log, keyed by ``record_key``, in arrival order within files.

    No repartition by key: a hot key would make one writer task hold a large
    share of the log. Consumers group by ``record_key`` and order by
    ``log_offset`` when they fold.
    """
    merged = C.merge_channels(
        C.normalize_warehouse_feed(tables.read_wms_movements(spark, tables.table_path(base_dir, "wms_movements"))),
        C.normalize_store_feed(tables.read_pos_tickets(spark, tables.table_path(base_dir, "pos_tickets"))),
        C.normalize_ecommerce_feed(tables.read_ecom_messages(spark, tables.table_path(base_dir, "ecom_messages"))),
    )
    ordered = merged.sortWithinPartitions("log_offset")
    return sinks.write_parquet(ordered, sinks.run_dir(output_root, sinks.new_run_id()))


def merged_events(merged: DataFrame) -> DataFrame:
    """Merged channel events as decoded log records: each feed is a partition of the log, other event types are errors."""
    kind, feed = F.col("event_type"), F.array_position(F.array(F.lit("WMS"), F.lit("POS"), F.lit("ECOMMERCE")), F.col("source_system"))
    return merged.select(
        "*",
        feed.cast("int").alias("log_partition"),
        F.when(kind.isNotNull() & ~X.is_known_event_type(kind), F.lit("unknown_event_type")).alias("decode_error"),
    )


def sync_channels(spark: SparkSession, base_dir: str, output_root: str) -> str:
    """Merge the raw feeds into one log, set rejects aside and fold the rest into stock.

    Writes ``log`` (the merged canonical events), ``dead_letters`` (rejected
    events with ``reject_reason``) and ``stock_levels`` below a new run folder
    and returns that folder. Each feed counts as one partition of the log, so a
    message landed twice is one event, and the shared sequence orders the fold.
    """
    run = sinks.run_dir(output_root, sinks.new_run_id())
    merged = spark.read.parquet(merge_channels_to_log(spark, base_dir, f"{run}/log"))
    validated = D.validate_events(merged_events(merged))
    sinks.write_parquet(validated.where(F.col("reject_reason").isNotNull()), f"{run}/dead_letters")
    stock = fold.stock_levels(fold.fold_input(D.valid_events(validated), fold.plan_segments(merged)))
    sinks.write_parquet(stock, f"{run}/stock_levels")
    return run


def resume_from_topic(
    spark: SparkSession,
    topic_path: str,
    event_log_path: str,
    offsets_path: str,
    consumer_group: str = "stock-levels-app",
    plan: DataFrame | None = None,
) -> DataFrame:
    """Rebuild stock from the landed stock-level topic and apply the log's events that it does not hold yet.

    The recovered state (newest well-formed record per key, tombstones
    deleting keys) is the starting point. Its ``version`` is the number of events that
    it holds, so exactly the later ones of the key are applied, in log order, whether the group's
    commits are behind the topic or ahead of it; the log has to reach back to the key's first event. Keys
    without a recovered state start empty after the group's latest commit of the partition. ``last_offset`` is the highest applied
    event log offset, null for recovered keys that received no event.
    """
    recovered = checkpointed(state_recovery(tables.read_log_records(spark, topic_path))).withColumn(
        "last_offset", F.lit(None).cast("bigint")
    )
    commits = latest_commits(tables.read_consumer_offsets(spark, offsets_path)).where(
        F.col("consumer_group") == consumer_group
    )
    records = tables.read_log_records(spark, event_log_path)
    valid = D.valid_events(D.validated_log(records.where(F.col("record_key").isNotNull()), distinct=False))
    if plan is None:
        plan = fold.plan_segments(records)
    segmented = not plan.isEmpty()
    events = fold.fold_input(distinct_records(valid), plan).withColumn("one", F.lit(1))
    numbered = running_sum_in_key(checkpointed(events) if segmented else events, "one", "number", segmented=segmented)
    known = recovered.select("record_key", F.col("version").alias("held"))
    pending = (
        numbered.join(known, "record_key", "left")
        .join(broadcast_if_small(commits.select("log_partition", "committed_offset")), "log_partition", "left")
        .where(F.coalesce(F.col("number") > F.col("held"), F.col("log_offset") > F.col("committed_offset"), F.lit(True)))
    )
    return fold.stock_levels(pending, initial=recovered)
