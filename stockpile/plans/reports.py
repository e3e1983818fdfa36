"""Stock reports built on the fold, the changelog and the event stream.

All of them are grouped aggregates (combined map-side before the shuffle) or
per-key scans that go through the segment helpers, so a hot key never lands
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.functions import expressions as X
from stockpile.operators.runs import last_per_period, stock_after_runs, stock_at_period_ends, summarise_runs
from stockpile.operators.segments import running_sum_in_key
from stockpile.session import checkpointed

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def sku_network_availability(stock: DataFrame) -> DataFrame:
    """Stock of each SKU summed over its locations; online availability apart."""
    return stock.groupBy("sku").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("on_hand").alias("on_hand"),
        F.sum("reserved").alias("reserved"),
        F.sum("in_transit").alias("in_transit"),
        F.sum("available_to_sell").alias("available_to_sell"),
        F.coalesce(F.sum(F.when(F.col("location_id") == "ONLINE", F.col("available_to_sell"))), _zero()).alias(
            "online_available"
        ),
    )


def location_stock_totals(stock: DataFrame) -> DataFrame:
    """Keys, units on hand, reserved and in transit, and keys with nothing on hand, per location."""
    return stock.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("on_hand").alias("on_hand"),
        F.sum("reserved").alias("reserved"),
        F.sum("in_transit").alias("in_transit"),
        F.count_if(F.col("on_hand") == 0).alias("out_of_stock"),
    )


def reservation_exposure(stock: DataFrame) -> DataFrame:
    """Keys with more reserved than on hand (over-reservation succeeds in this model)."""
    return stock.where(F.col("reserved") > F.col("on_hand")).select(
        "record_key", "location_id", "on_hand", "reserved", (F.col("reserved") - F.col("on_hand")).alias("exposure")
    )


def clipped_units(changelog_details: DataFrame) -> DataFrame:
    """Units the zero floor discarded per key, and the events where it bit."""
    clipped = [F.col(f"clipped_{c}") for c in ("on_hand", "reserved", "in_transit")]
    return changelog_details.groupBy("record_key").agg(
        F.sum(clipped[0]).alias("clipped_on_hand"),
        F.sum(clipped[1]).alias("clipped_reserved"),
        F.sum(clipped[2]).alias("clipped_in_transit"),
        F.count_if((clipped[0] > 0) | (clipped[1] > 0) | (clipped[2] > 0)).alias("clipped_events"),
    )


def stockout_intervals(changelog_details: DataFrame) -> DataFrame:
    """Maximal runs of versions with nothing on hand, and the update that ended each.

    A run starts at a version with ``on_hand = 0`` whose previous state had
    stock (or at version 1); it ends at the next version with ``on_hand > 0``.
    Starts and ends alternate, so numbering them with a running count per key
    pairs the k-th start with the k-th end by an equi-join.
    """
    events = changelog_details.withColumn(
        "_start", ((F.col("on_hand") == 0) & ((F.col("version") == 1) | (F.col("old_on_hand") > 0))).cast("int")
    ).withColumn("_end", ((F.col("on_hand") > 0) & (F.col("version") > 1) & (F.col("old_on_hand") == 0)).cast("int"))
    marked = events.where((F.col("_start") == 1) | (F.col("_end") == 1)).select(
        "record_key",
        "segment",
        F.col("last_offset").alias("log_offset"),
        "log_partition",
        "version",
        "record_ts",
        "key_versions",
        "_start",
        "_end",
    )
    # Few versions start or end a run; they are written once because four branches read them.
    numbered = running_sum_in_key(checkpointed(marked), "_start", "_run")
    starts = numbered.where(F.col("_start") == 1).select(
        "record_key", "_run", "key_versions", F.col("version").alias("start_version"), F.col("record_ts").alias("start_ts")
    )
    ends = numbered.where(F.col("_end") == 1).select(
        "record_key", "_run", F.col("version").alias("end_version"), F.col("record_ts").alias("end_ts")
    )
    runs = starts.join(ends, ["record_key", "_run"], "left")
    return runs.select(
        "record_key",
        "start_version",
        "start_ts",
        "end_version",
        "end_ts",
        F.coalesce(
            F.col("end_version") - F.col("start_version"), F.col("key_versions") - F.col("start_version") + 1
        ).alias("updates"),
    )


def apply_late_events(changelog_details: DataFrame) -> DataFrame:
    """Every applied event with ``is_late`` and the stock record it produced."""
    return changelog_details.select(
        "record_key",
        "version",
        F.col("last_offset").alias("log_offset"),
        F.col("event_ts").alias("event_time"),
        "is_late",
        "on_hand",
        "reserved",
        "in_transit",
        "last_updated",
    )


def late_event_report(changelog_details: DataFrame) -> DataFrame:
    """Per key: late events and the largest lateness in seconds.

    Lateness is measured against the latest event time among the key's earlier
    events, which is ``latest_before`` in the changelog details.
    """
    late = changelog_details.where(F.col("is_late"))
    lateness = (F.unix_micros(F.col("latest_before")) - F.unix_micros(F.col("event_ts"))) / 1_000_000.0
    return late.groupBy("record_key").agg(
        F.count(F.lit(1)).alias("late_events"), F.max(lateness).alias("max_lateness_seconds")
    )


def coalesce_updates(events: DataFrame, segmented: bool, interval: str = "1 hour") -> DataFrame:
    """The last update per key and flush interval (interval floor of the event's arrival), from fold input."""
    flush = F.window(F.col("record_ts"), interval).start
    states = stock_after_runs(summarise_runs(events, flush), segmented)
    return last_per_period(states).select(*schemas.STOCK_COLUMNS, F.col("period").alias("flush_start"))


def daily_stock_snapshots(events: DataFrame, segmented: bool) -> DataFrame:
    """End-of-day stock of every key for every day from its first arrival to the log's last day, from fold input.

    The stock of a day is that over all events that had arrived by its end, in log
    order, also where arrival times fall while log positions rise. Days without
    events carry the previous day forward. Rows per key are bounded by the
    number of days, so the forward fill is a small per-key window.
    """
    cols = [c for c in schemas.STOCK_COLUMNS if c != "record_key"]
    ends = stock_at_period_ends(events, X.utc_date(F.col("record_ts")), segmented)
    end_of_day = checkpointed(ends.select("record_key", F.col("period").alias("stock_date"), F.struct(*cols).alias("r")))
    last_day = end_of_day.agg(F.max("stock_date")).scalar()
    first_days = end_of_day.groupBy("record_key").agg(F.min("stock_date").alias("_first_day"))
    calendar = first_days.select(
        "record_key", F.explode(F.sequence(F.col("_first_day"), last_day)).alias("stock_date")
    )
    filled = calendar.join(end_of_day, ["record_key", "stock_date"], "left")
    w = Window.partitionBy("record_key").orderBy("stock_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filled.withColumn("r", F.last("r", ignorenulls=True).over(w))
    return filled.select("stock_date", "record_key", *[F.col(f"r.{c}").alias(c) for c in cols])


def daily_demand(deduped: DataFrame) -> DataFrame:
    """Units sold, returned, reserved and fulfilled per key and event-time day."""
    q = F.col("quantity_delta")
    t = F.col("event_type")
    events = deduped.where(X.abs_quantity_in_range(q)).withColumn("event_date", X.utc_date(F.col("event_ts")))

    def total(expr):
        return F.coalesce(F.sum(expr), _zero())

    return events.groupBy("record_key", "event_date").agg(
        total(F.when(t == "SALE", F.abs(q))).alias("sold"),
        total(F.when(t == "RETURN", q)).alias("returned"),
        total(F.when(t == "RESERVATION", F.abs(q))).alias("reserved"),
        total(F.when(t == "FULFILLMENT", F.abs(q))).alias("fulfilled"),
    )


def transfer_reconciliation(deduped: DataFrame) -> DataFrame:
    """Outbound and inbound transfer legs matched by correlation id."""
    q = F.col("quantity_delta")
    t = F.col("event_type")
    legs = deduped.where(
        t.isin("TRANSFER_OUT", "TRANSFER_IN") & F.col("correlation_id").isNotNull() & X.abs_quantity_in_range(q)
    )
    agg = legs.groupBy("correlation_id").agg(
        F.coalesce(F.sum(F.when(t == "TRANSFER_OUT", F.abs(q))), _zero()).alias("out_units"),
        F.coalesce(F.sum(F.when(t == "TRANSFER_IN", q)), _zero()).alias("in_units"),
        F.count_distinct(F.when(t == "TRANSFER_OUT", F.col("location_id"))).alias("out_locations"),
        F.count_distinct(F.when(t == "TRANSFER_IN", F.col("location_id"))).alias("in_locations"),
    )
    return agg.withColumn("open_units", F.col("out_units") - F.col("in_units"))


def top_selling_keys(deduped: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most units sold; ties by key in code-point order.

    Totals are a grouped sum; the top ``n`` are then taken by Spark's
    ``TakeOrderedAndProject`` (a bounded per-partition heap), not a global sort.
    """
    q = F.col("quantity_delta")
    sold = (
        deduped.where((F.col("event_type") == "SALE") & X.abs_quantity_in_range(q))
        .groupBy("record_key")
        .agg(F.sum(F.abs(q)).alias("sold"))
    )
    top = sold.orderBy(F.col("sold").desc(), F.col("record_key").asc()).limit(n)
    w = Window.orderBy(F.col("sold").desc(), F.col("record_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("sales_rank"), "record_key", "sold")


def redelivery_impact(stock: DataFrame, stock_deduped: DataFrame) -> DataFrame:
    """Keys whose counters change when redelivered events are applied once."""
    d = stock_deduped.select(
        "record_key",
        F.col("on_hand").alias("dedup_on_hand"),
        F.col("reserved").alias("dedup_reserved"),
        F.col("in_transit").alias("dedup_in_transit"),
    )
    joined = stock.select("record_key", "on_hand", "reserved", "in_transit").join(d, "record_key", "full")
    differs = (
        ~F.col("on_hand").eqNullSafe(F.col("dedup_on_hand"))
        | ~F.col("reserved").eqNullSafe(F.col("dedup_reserved"))
        | ~F.col("in_transit").eqNullSafe(F.col("dedup_in_transit"))
    )
    return joined.where(differs)


def hourly_event_volume(valid: DataFrame) -> DataFrame:
    """Valid events and units moved per event-time hour and type."""
    q = F.col("quantity_delta")
    return (
        valid.withColumn("window_start", F.window(F.col("event_ts"), "1 hour").start)
        .groupBy("window_start", "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum(F.when(X.abs_quantity_in_range(q), F.abs(q))), _zero()).alias("units"),
        )
    )


def key_payload_mismatch(valid: DataFrame) -> DataFrame:
    """Keyed valid events whose payload SKU or location disagrees with their record key."""
    derived = X.record_key_of(F.col("sku"), F.col("location_id"))
    return valid.where(F.col("record_key").isNotNull() & ~F.coalesce(derived == F.col("record_key"), F.lit(False))).select(
        "log_partition", "log_offset", "record_key", derived.alias("derived_key"), "sku", "location_id", "event_id"
    )


def approx_distinct_skus_per_location(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct SKUs per location (relative error ``rsd``)."""
    return (
        valid.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.approx_count_distinct("sku", rsd).alias("approx_skus"))
    )


def approx_quantity_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of |quantity| per event type (rank error 1/accuracy)."""
    q = F.col("quantity_delta")
    a = F.abs(q)
    return (
        valid.where(X.abs_quantity_in_range(q))
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.percentile_approx(a, 0.5, accuracy).alias("p50"),
            F.percentile_approx(a, 0.9, accuracy).alias("p90"),
            F.percentile_approx(a, 0.99, accuracy).alias("p99"),
        )
    )


def heavy_keys(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of keyed valid events.

    Counts are exact (a map-side-combined grouped count) and so lie within any
    error bound; the total is a scalar subquery over the per-key counts.
    """
    keyed = valid.where(F.col("record_key").isNotNull())
    # One row per key, written once so the total does not decode the log again.
    counts = checkpointed(keyed.groupBy("record_key").agg(F.count(F.lit(1)).alias("approx_events")))
    total = counts.agg(F.sum("approx_events")).scalar()
    return (
        counts.withColumn("share", F.col("approx_events") / total)
        .where(F.col("share") >= min_share)
        .select("record_key", "approx_events", "share")
    )
