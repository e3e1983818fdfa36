"""Jobs that keep published tables up to date for their readers.

The tables are ``event_log``, ``stock_levels``, ``dead_letters``,
``stock_snapshot`` and the landed feeds, under their names in a
``PublishedTables`` root. Every job writes new folders and switches readers to all of
them at once, so a job that stops halfway changes nothing, and a repeated one
finds its work done.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile import schemas
from stockpile.operators import decode as D
from stockpile.operators import fold
from stockpile.operators.erase import erase_user_ids
from stockpile.operators.topic import compact_latest
from stockpile.plans.monitoring import EVENT_LOG_RETENTION_MS, apply_retention
from stockpile.published import PublishedTables, Version
from stockpile.sources.offsets import furthest, next_offsets, records_after, records_through
from stockpile.sources.tables import distinct_records, spread_input

# The last offset of each log partition that is in the stock table, and in the dead letters.
COVERED = "stock_through_offsets"
ROUTED = "dead_letters_through_offsets"


def advance_stock(tables: PublishedTables, log: DataFrame, through: int | None = None, at_most: int | None = None) -> Version:
    """Apply the log records that earlier runs have not covered to the published stock table.

    ``log`` holds envelope columns and may have lost the records of earlier runs. A run covers every offset up to
    ``through``, or up to the log's end, but ``at_most`` so many offsets of each partition. Partitions advance
    independently. New dead letters are added to theirs.
    """
    base = tables.current()
    covered = base.facts.get(COVERED, {})
    new = records_after(log, covered)
    end = next_offsets(new if through is None else new.where(F.col("log_offset") <= through), at_most)
    if not end:
        return base
    folders = _apply(tables, base, records_through(new, end))
    covered = furthest(covered, end)
    return tables.publish(base, folders, **{COVERED: covered, ROUTED: furthest(covered, base.facts.get(ROUTED, {}))})


def catch_up(tables: PublishedTables, log: DataFrame, at_most: int) -> Version:
    """Advance the published stock table to the log's end in runs of ``at_most`` offsets of each partition.

    Every run is published, so a long backlog needs the disk of one run only, and a job that stops halfway goes on
    from its last run.
    """
    version = tables.current()
    while (after := advance_stock(tables, log, at_most=at_most)) != version:
        version = after
    return version


def apply_micro_batch(tables: PublishedTables, records: DataFrame, batch_id: int, stream: str) -> Version:
    """Apply a micro-batch of log records to the published stock table and dead letters, once however often it is run.

    The batch is folded like a batch job, from the published stock on, so a hot key is spread over several tasks.
    Records at or below a key's ``last_offset`` are copies or replays and are skipped. ``stream`` names the stream,
    whose batches are counted.
    """
    base = tables.current()
    last = f"last_batch_of_{stream}"
    if base.facts.get(last, -1) >= batch_id:
        return base
    return tables.publish(base, _apply(tables, base, records), **{last: batch_id})


def _apply(tables: PublishedTables, base: Version, new: DataFrame) -> dict[str, list[str]]:
    """Folders of stock and dead letters after ``new`` log records, which are decoded once."""
    checked = D.validate_events(D.decode_events(spread_input(new), keep_value=True), keep_value=True)
    slim = checked.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    validated = tables.spark.read.schema(slim.schema).parquet(tables.write("validated", slim))
    known = tables.read("dead_letters", schemas.DEAD_LETTERS, base).select("log_partition", "log_offset")
    rejected = distinct_records(D.dead_letters(validated)).join(known, ["log_partition", "log_offset"], "left_anti")
    letters = tables.write("dead_letters", rejected.select(*schemas.DEAD_LETTERS.names))
    plan = fold.plan_segments(validated)
    events = fold.fold_input(distinct_records(D.valid_events(validated)), plan)

    def advance(stock: DataFrame) -> DataFrame:
        return fold.stock_levels(fold.drop_seen_events(events, stock, plan), initial=stock)

    return {
        "stock_levels": tables.merge(base, "stock_levels", schemas.STOCK, D.applicable_events(D.valid_events(validated)), advance),
        "dead_letters": [*base.folders.get("dead_letters", []), letters],
    }


def route_dead_letters(tables: PublishedTables, log: DataFrame) -> Version:
    """Add the rejected records that no earlier run has seen to the published dead letters, each once."""
    base = tables.current()
    seen = base.facts.get(ROUTED, {})
    new = records_after(log, seen)
    end = next_offsets(new)
    if not end:
        return base
    rejected = distinct_records(D.dead_letters(D.validated_log(records_through(new, end), keep_value=True, distinct=False)))
    folders = [*base.folders.get("dead_letters", []), tables.write("dead_letters", rejected)]
    return tables.publish(base, {"dead_letters": folders}, **{ROUTED: furthest(seen, end)})


def dead_letters(tables: PublishedTables) -> DataFrame:
    """The published dead letters."""
    return tables.read("dead_letters", schemas.DEAD_LETTERS)


def retain_event_log(tables: PublishedTables, as_of: dt.datetime | str) -> Version:
    """Leave only the records received within 30 days of ``as_of`` in the published event log, copies included."""
    base = tables.current()
    kept = apply_retention(tables.read("event_log", schemas.ENVELOPE, base), as_of, EVENT_LOG_RETENTION_MS)
    return tables.publish(base, {"event_log": [tables.write("event_log", kept)]})


def stock_of_sku(tables: PublishedTables, sku: str) -> DataFrame:
    """One SKU's rows of the published stock table; files without it are skipped."""
    return tables.read("stock_levels", schemas.STOCK).where(F.col("sku") == sku)


def upsert_snapshot(tables: PublishedTables, log: DataFrame) -> Version:
    """Advance the published ``stock_snapshot`` by the records above each key's ``last_offset``.

    Keys without new events keep their rows; keys with new events continue from the
    snapshot's counters and version; new keys start empty.
    """
    base = tables.current()
    snapshot = tables.read("stock_snapshot", schemas.STOCK_SNAPSHOT, base)
    records = spread_input(log.where(F.col("record_key").isNotNull()))
    valid = D.valid_events(D.validated_log(records, distinct=False))
    plan = fold.plan_segments(log)
    events = fold.drop_seen_events(fold.fold_input(distinct_records(valid), plan), snapshot, plan)
    return tables.publish(base, {"stock_snapshot": [tables.write("stock_snapshot", fold.stock_levels(events, initial=snapshot))]})


@dataclass(frozen=True)
class Topic:
    """A topic, the table that holds it, and how long its records stay; without a limit it is compacted instead."""

    name: str
    table: str
    schema: T.StructType
    days: int | None
    received: str = "record_ts"


TOPICS = (
    Topic("inventory.events.raw.warehouse", "wms_movements", schemas.WMS_MOVEMENTS, 7, "received_at"),
    Topic("inventory.events.raw.store", "pos_tickets", schemas.POS_TICKETS, 7, "received_at"),
    Topic("inventory.events.raw.ecommerce", "ecom_messages", schemas.ECOM_MESSAGES, 7, "received_at"),
    Topic("inventory.events.canonical", "event_log", schemas.ENVELOPE, 30),
    Topic("inventory.stock-levels", "stock_topic", schemas.ENVELOPE, None),
    Topic("inventory.dlq", "dead_letters", schemas.DEAD_LETTERS, 7),
)

HOUSEKEEPING = "topic string, retention_days int, rows_before long, rows_after long, oldest_kept timestamp"


def keep_house(tables: PublishedTables, as_of: dt.datetime | str, topics: tuple[Topic, ...] = TOPICS) -> DataFrame:
    """Take expired and superseded records out of the published tables; one row per topic tells what stayed.

    Dead letters and stock are brought up to date first, so no log record expires before its effect is saved. All
    tables change at once. A table that loses nothing keeps its folders.
    """
    if any(topic.table == "event_log" for topic in topics):
        advance_stock(tables, tables.read("event_log", schemas.ENVELOPE))
    base = tables.current()
    folders, reports = {}, []
    for topic in topics:
        rows = tables.read(topic.table, topic.schema, base)
        if topic.days is None:
            kept = compact_latest(rows).select(*topic.schema.names)
        else:
            kept = apply_retention(rows, as_of, topic.days * 86_400_000, topic.received)
        before = rows.count()
        after, oldest = kept.agg(F.count("*"), F.unix_micros(F.min(topic.received))).first()
        if after < before:
            folders[topic.table] = [tables.write(topic.table, kept)]
        reports.append((topic.name, topic.days, before, after, oldest))
    if folders:
        tables.publish(base, folders)
    report = tables.spark.createDataFrame(reports, HOUSEKEEPING.replace("timestamp", "long"))
    return report.withColumn("oldest_kept", F.timestamp_micros("oldest_kept"))


def erase_people(tables: PublishedTables, user_ids: DataFrame) -> Version:
    """Take the listed people's ids out of the published log and dead letters; nothing else in them changes."""
    base = tables.current()
    folders = {}
    for table, schema in (("event_log", schemas.ENVELOPE), ("dead_letters", schemas.DEAD_LETTERS)):
        if table in base.folders:
            folders[table] = [tables.write(table, erase_user_ids(tables.read(table, schema, base), user_ids))]
    return tables.publish(base, folders)
