"""Raw channel feeds (warehouse, store, online shop) to canonical events.

Each feed is mapped with plain projections; values pass unchanged (no trimming
or re-casing) so that dirty values reach validation as they arrived. A message
landed twice repeats its ``seq`` and appears once; a message re-sent under a
later ``seq`` stays a separate row, as it is in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.functions import expressions as X

WAREHOUSE_TYPES = ("RECEIPT", "TRANSFER_IN", "TRANSFER_OUT", "ADJUSTMENT")
ECOMMERCE_TYPES = ("RESERVATION", "RELEASE", "FULFILLMENT")

def _null_text() -> F.Column:
    return F.lit(None).cast("string")


def _one_per_seq(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["seq"])


def _units(col: str = "units") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0).cast("bigint"))


def normalize_warehouse_feed(movements: DataFrame, distinct: bool = True) -> DataFrame:
    """Warehouse movements as canonical events (``movement`` is the event type)."""
    feed = _one_per_seq(movements) if distinct else movements
    return feed.select(
        F.col("seq").alias("log_offset"),
        F.col("received_at").alias("record_ts"),
        F.col("movement_id").alias("event_id"),
        F.col("movement").alias("event_type"),
        F.col("item").alias("sku"),
        F.col("site").alias("location_id"),
        _units().alias("quantity_delta"),
        F.lit("WMS").alias("source_system"),
        F.col("moved_at").alias("event_ts"),
        _null_text().alias("correlation_id"),
        _null_text().alias("user_id"),
        F.col("note").alias("reason"),
    )


def normalize_store_feed(tickets: DataFrame, distinct: bool = True) -> DataFrame:
    """Store tickets as SALE or RETURN events by ``is_return`` (null stays null)."""
    feed = _one_per_seq(tickets) if distinct else tickets
    return feed.select(
        F.col("seq").alias("log_offset"),
        F.col("received_at").alias("record_ts"),
        F.col("ticket_id").alias("event_id"),
        F.when(F.col("is_return"), F.lit("RETURN")).when(~F.col("is_return"), F.lit("SALE")).alias("event_type"),
        F.col("item").alias("sku"),
        F.col("store").alias("location_id"),
        _units().alias("quantity_delta"),
        F.lit("POS").alias("source_system"),
        F.col("rung_at").alias("event_ts"),
        _null_text().alias("correlation_id"),
        F.col("cashier").alias("user_id"),
        _null_text().alias("reason"),
    )


def normalize_ecommerce_feed(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Online-shop messages as canonical events; ``epoch_micros`` becomes the event time."""
    feed = _one_per_seq(messages) if distinct else messages
    return feed.select(
        F.col("seq").alias("log_offset"),
        F.col("received_at").alias("record_ts"),
        F.col("message_id").alias("event_id"),
        F.col("action").alias("event_type"),
        F.col("item").alias("sku"),
        F.col("node").alias("location_id"),
        _units().alias("quantity_delta"),
        F.lit("ECOMMERCE").alias("source_system"),
        F.timestamp_micros(F.col("epoch_micros")).alias("event_ts"),
        F.col("order_id").alias("correlation_id"),
        _null_text().alias("user_id"),
        _null_text().alias("reason"),
    )


def merge_channels(warehouse: DataFrame, store: DataFrame, ecommerce: DataFrame) -> DataFrame:
    """One canonical log in the shared arrival sequence, keyed ``sku:locationId``.

    Input: the three normalised feeds. ``record_key`` is null when either part
    is null; nothing is trimmed. The shared ``seq`` is the log offset.
    """
    merged = warehouse.unionByName(store).unionByName(ecommerce)
    return merged.select(
        X.record_key_of(F.col("sku"), F.col("location_id")).alias("record_key"), *schemas.CANONICAL_COLUMNS
    )


def feed_quality(feed_name: str, feed: DataFrame, id_col: str, type_ok: F.Column, event_time: F.Column) -> DataFrame:
    """Profile of one raw feed: repeats, missing fields, unknown names, late times.

    Rows repeating a ``seq`` are copies of one message, so the feed is first
    reduced to one row per ``seq`` (keeping how many rows it had); every count
    but ``row_count`` is over messages. ``late`` means the event time is more
    than one hour before ``received_at``.
    """
    messages = feed.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.any_value(F.col(id_col)).alias("_id"),
        F.any_value(F.col("item")).alias("_item"),
        F.any_value(F.coalesce(type_ok, F.lit(False))).alias("_type_ok"),
        F.any_value(event_time < F.col("received_at") - F.expr("INTERVAL 1 HOUR")).alias("_late"),
    )
    return messages.agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("_id").alias("distinct_ids"),
        (F.count("_id") - F.count_distinct("_id")).alias("resent"),
        F.count_if(F.col("_item").isNull()).alias("null_items"),
        F.count_if(F.col("_item").isNotNull() & X.is_blank(F.col("_item"))).alias("blank_items"),
        F.count_if(~F.col("_type_ok")).alias("unknown_types"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late"),
    ).select(
        F.lit(feed_name).alias("feed"),
        "row_count",
        "messages",
        "distinct_ids",
        "resent",
        "null_items",
        "blank_items",
        "unknown_types",
        "late",
    )


def feed_quality_report(movements: DataFrame, tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """One profile row per feed: warehouse, store and ecommerce."""
    warehouse = feed_quality(
        "warehouse", movements, "movement_id", F.col("movement").isin(*WAREHOUSE_TYPES), F.col("moved_at")
    )
    store = feed_quality("store", tickets, "ticket_id", F.col("is_return").isNotNull(), F.col("rung_at"))
    ecommerce = feed_quality(
        "ecommerce",
        messages,
        "message_id",
        F.col("action").isin(*ECOMMERCE_TYPES),
        F.timestamp_micros(F.col("epoch_micros")),
    )
    return warehouse.unionByName(store).unionByName(ecommerce)
