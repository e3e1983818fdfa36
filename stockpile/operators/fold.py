"""The stock fold: events of each key, in log order, into stock counters.

Each counter follows ``x_n = max(0, x_(n-1) + d_n)`` (a Lindley recursion), so
a plain ``SUM`` is wrong whenever the floor bites. With prefix sums
``s_n = d_1 + ... + d_n`` and prefix minima ``m_n = min(s_1..s_n)`` the state
after event n, starting from ``x_0``, is

    x_n = s_n + max(x_0, -m_n)

so the whole fold is a running ``sum`` and a running ``min`` over a window
ordered by ``log_offset``, which Spark evaluates in one sort with no Python.

Hot keys. A window partitioned by key puts a key's entire history into one
task, which does not scale when one key carries a large share of the log. The
fold therefore works in two levels:

1. Rows are partitioned by ``(record_key, segment)``. A segment is an offset
   range of one key; ordinary keys have a single segment, keys with more rows
   than ``stockpile.fold.segmentRows`` get several (see ``plan_segments``).
   Each segment is scanned on its own and summarised as ``(A, B)`` with
   ``A = s_last`` and ``B = s_last - m_last``; the segment maps an entering
   state ``X`` to ``max(X + A, B)``.
2. The summaries (a few rows per key) are combined per key in segment order.
   With ``P`` the prefix sum of ``A``, the state entering segment c is
   ``P_c + max(x_0, max_(j<c)(B_j - P_(j+1)))``.

The result is exact for any segmentation, so the segment plan only affects
balance, never results. Copies of one log record (same partition and offset)
fall into the same segment and are dropped during the segment sort, so the
fold needs no separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile import schemas
from stockpile.operators.decode import applicable_events, event_deltas
from stockpile.session import checkpointed

COUNTERS = ("on_hand", "reserved", "in_transit")
ORDER = ("log_offset", "log_partition")

SEGMENT_ROWS_CONF = "stockpile.fold.segmentRows"
DEFAULT_SEGMENT_ROWS = 2_000_000
BROADCAST_KEYS_CONF = "stockpile.fold.maxBroadcastKeys"
DEFAULT_BROADCAST_KEYS = 100_000

SEGMENT_PLAN = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("seg_base", T.LongType()),
        T.StructField("seg_span", T.LongType()),
        T.StructField("seg_count", T.LongType()),
    ]
)

_UNBOUNDED = Window.unboundedPreceding


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def plan_segments(records: DataFrame, rows_per_segment: int | None = None, max_broadcast_keys: int | None = None) -> DataFrame:
    """Offset segments for keys with more than ``rows_per_segment`` log records.

    Counts raw log records per key (an upper bound on applied events; only the
    key and offset columns are read, and the count is combined map-side). A
    hot key with ``n`` rows over offsets ``[lo, hi]`` gets ``ceil(n / rows)``
    equal offset ranges. At most ``total_rows / rows_per_segment`` keys
    qualify; the plan is broadcast when it has no more than
    ``max_broadcast_keys`` rows and joined by a shuffle otherwise.
    """
    spark = records.sparkSession
    rows = rows_per_segment or _conf_int(spark, SEGMENT_ROWS_CONF, DEFAULT_SEGMENT_ROWS)
    cap = max_broadcast_keys or _conf_int(spark, BROADCAST_KEYS_CONF, DEFAULT_BROADCAST_KEYS)
    stats = (
        records.where(F.col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi"))
        .where(F.col("n") > rows)
        .select(
            "record_key",
            F.col("lo").alias("seg_base"),
            F.ceil((F.col("hi") - F.col("lo") + 1) / F.ceil(F.col("n") / rows)).cast("bigint").alias("seg_span"),
            F.ceil(F.col("n") / rows).cast("bigint").alias("seg_count"),
        )
    )
    head = stats.limit(cap + 1).collect()
    if len(head) <= cap:
        return F.broadcast(spark.createDataFrame(head, SEGMENT_PLAN))
    return stats


def no_segments(spark: SparkSession) -> DataFrame:
    """An empty plan: every key is scanned as one segment."""
    return spark.createDataFrame([], SEGMENT_PLAN)


def assign_segments(events: DataFrame, plan: DataFrame | None) -> DataFrame:
    """Add ``segment``: the offset range of a hot key the row belongs to, else 0."""
    if plan is None:
        return events.withColumn("segment", F.lit(0).cast("bigint"))
    seg = F.floor((F.col("log_offset") - F.col("seg_base")) / F.col("seg_span"))
    seg = F.least(F.greatest(seg, F.lit(0)), F.col("seg_count") - 1)
    return (
        events.join(plan, "record_key", "left")
        .withColumn("segment", F.coalesce(seg, F.lit(0)).cast("bigint"))
        .drop("seg_base", "seg_span", "seg_count")
    )


def fold_input(valid: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Applicable events (keyed, quantity in range) with deltas and segment."""
    return assign_segments(event_deltas(applicable_events(valid)), plan)


def _order_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _segment_window() -> Window:
    return Window.partitionBy("record_key", "segment").orderBy(*ORDER)


def scan_segments(events: DataFrame, per_event: bool) -> DataFrame:
    """Level 1: drop copies, then running sums (and minima) within each segment."""
    w = _segment_window()
    is_copy = (F.lag("log_offset").over(w) == F.col("log_offset")) & (
        F.lag("log_partition").over(w) == F.col("log_partition")
    )
    scanned = events.withColumn("_copy", F.coalesce(is_copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    run = w.rowsBetween(_UNBOUNDED, Window.currentRow)
    for c in COUNTERS:
        scanned = scanned.withColumn(f"s_{c}", F.sum(f"d_{c}").over(run))
    if per_event:
        scanned = scanned.withColumn("seg_n", F.row_number().over(w))
        for c in COUNTERS:
            scanned = scanned.withColumn(f"m_{c}", F.min(f"s_{c}").over(run))
        for c in COUNTERS:
            scanned = scanned.withColumn(f"mp_{c}", F.lag(f"m_{c}").over(w))
        scanned = scanned.withColumn("prev_max_ts", F.max("event_ts").over(w.rowsBetween(_UNBOUNDED, -1)))
    return scanned


def _summarise_segments(scanned: DataFrame) -> DataFrame:
    """One row per (key, segment): A, B, count and boundary attributes."""
    order = _order_struct()
    aggs = []
    for c in COUNTERS:
        aggs.append(F.sum(f"d_{c}").alias(f"a_{c}"))
        aggs.append(F.min(f"s_{c}").alias(f"m_{c}"))
    aggs += [
        F.count(F.lit(1)).alias("n"),
        F.min_by("sku", order).alias("first_sku"),
        F.min_by("location_id", order).alias("first_location"),
        F.max_by("event_ts", order).alias("last_ts"),
        F.max("event_ts").alias("max_ts"),
        F.max("log_offset").alias("last_offset"),
    ]
    summary = scanned.groupBy("record_key", "segment").agg(*aggs)
    w2 = Window.partitionBy("record_key").orderBy("segment").rowsBetween(_UNBOUNDED, Window.currentRow)
    for c in COUNTERS:
        p_incl = F.sum(f"a_{c}").over(w2)
        summary = summary.withColumn(f"p_{c}", p_incl)
        summary = summary.withColumn(f"r_{c}", F.col(f"a_{c}") - F.col(f"m_{c}") - F.col(f"p_{c}"))
    return summary


def _initial_columns(initial: DataFrame) -> DataFrame:
    return initial.select(
        "record_key",
        *[F.col(c).alias(f"x0_{c}") for c in COUNTERS],
        F.col("version").alias("v0"),
        F.col("sku").alias("snap_sku"),
        F.col("location_id").alias("snap_location"),
        F.col("last_updated").alias("snap_last_updated"),
        F.col("last_offset").alias("snap_last_offset"),
    )


def with_derived(stock: DataFrame) -> DataFrame:
    """Add available_to_sell = max(0, on_hand) and total_quantity = on_hand + in_transit."""
    return stock.withColumn("available_to_sell", F.greatest(F.lit(0).cast("bigint"), F.col("on_hand"))).withColumn(
        "total_quantity", F.col("on_hand") + F.col("in_transit")
    )


def drop_seen_events(events: DataFrame, initial: DataFrame, plan: DataFrame | None) -> DataFrame:
    """Keep events above their key's ``last_offset`` in ``initial`` (all events of new keys).

    The snapshot side is expanded to one row per segment of a hot key so that
    this join and the segment scan share one partitioning by
    ``(record_key, segment)``: the events are shuffled once.
    """
    seen = initial.select("record_key", F.col("last_offset").alias("_seen_offset"))
    if plan is None:
        seen = seen.withColumn("segment", F.lit(0).cast("bigint"))
    else:
        seen = (
            seen.join(plan, "record_key", "left")
            .withColumn("segment", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("seg_count"), F.lit(1)) - 1)))
            .drop("seg_base", "seg_span", "seg_count")
        )
    joined = events.join(seen, ["record_key", "segment"], "left")
    return joined.where(F.col("_seen_offset").isNull() | (F.col("log_offset") > F.col("_seen_offset"))).drop("_seen_offset")


def stock_levels(events: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Current stock per key from fold input (see ``fold_input``).

    Without ``initial`` every key starts at zero; with it (a snapshot in the
    stock-record layout) the events must already be restricted to those above
    each key's ``last_offset`` (``drop_seen_events``), counters and version
    continue from the snapshot, its sku and location are kept, and snapshot
    keys without new events pass through unchanged.
    """
    summary = _summarise_segments(scan_segments(events, per_event=False))
    per_key = summary.groupBy("record_key").agg(
        *[F.sum(f"a_{c}").alias(f"sa_{c}") for c in COUNTERS],
        *[F.max(f"r_{c}").alias(f"mr_{c}") for c in COUNTERS],
        F.sum("n").alias("n"),
        F.max("last_offset").alias("new_last_offset"),
        F.max_by("last_ts", "segment").alias("new_last_ts"),
        F.min_by("first_sku", "segment").alias("first_sku"),
        F.min_by("first_location", "segment").alias("first_location"),
    )
    if initial is None:
        zero = F.lit(0).cast("bigint")
        stock = per_key.select(
            "record_key",
            F.col("first_sku").alias("sku"),
            F.col("first_location").alias("location_id"),
            *[(F.col(f"sa_{c}") + F.greatest(zero, F.col(f"mr_{c}"))).alias(c) for c in COUNTERS],
            F.col("new_last_ts").alias("last_updated"),
            F.col("n").alias("version"),
            F.col("new_last_offset").alias("last_offset"),
        )
        return with_derived(stock).select(*schemas.STOCK_COLUMNS)

    init = _initial_columns(initial)
    joined = per_key.join(init, "record_key", "full")
    counters = []
    for c in COUNTERS:
        x0 = F.coalesce(F.col(f"x0_{c}"), F.lit(0).cast("bigint"))
        counters.append(
            F.when(F.col("n").isNull(), x0).otherwise(F.col(f"sa_{c}") + F.greatest(x0, F.col(f"mr_{c}"))).alias(c)
        )
    stock = joined.select(
        "record_key",
        F.coalesce("snap_sku", "first_sku").alias("sku"),
        F.coalesce("snap_location", "first_location").alias("location_id"),
        *counters,
        F.coalesce("new_last_ts", "snap_last_updated").alias("last_updated"),
        (F.coalesce(F.col("v0"), F.lit(0).cast("bigint")) + F.coalesce(F.col("n"), F.lit(0).cast("bigint"))).alias(
            "version"
        ),
        F.coalesce("new_last_offset", "snap_last_offset").alias("last_offset"),
    )
    return with_derived(stock).select(*schemas.STOCK_COLUMNS)


def _segment_entries(summary: DataFrame, initial: DataFrame | None) -> DataFrame:
    """State entering each segment, key-level sku/location and earlier maxima."""
    w_prev = Window.partitionBy("record_key").orderBy("segment").rowsBetween(_UNBOUNDED, -1)
    w_first = Window.partitionBy("record_key").orderBy("segment").rowsBetween(_UNBOUNDED, Window.currentRow)
    if initial is not None:
        summary = summary.join(_initial_columns(initial), "record_key", "left")
    else:
        zero = F.lit(0).cast("bigint")
        summary = summary.select(
            "*",
            *[zero.alias(f"x0_{c}") for c in COUNTERS],
            zero.alias("v0"),
            F.lit(None).cast("string").alias("snap_sku"),
            F.lit(None).cast("string").alias("snap_location"),
            F.lit(None).cast("timestamp").alias("snap_last_updated"),
        )
    cols = [F.col("record_key"), F.col("segment")]
    for c in COUNTERS:
        x0 = F.coalesce(F.col(f"x0_{c}"), F.lit(0).cast("bigint"))
        entering = (F.col(f"p_{c}") - F.col(f"a_{c}")) + F.greatest(x0, F.max(f"r_{c}").over(w_prev))
        cols.append(entering.alias(f"x_{c}"))
    cols += [
        (F.coalesce(F.col("v0"), F.lit(0).cast("bigint")) + F.coalesce(F.sum("n").over(w_prev), F.lit(0).cast("bigint"))).alias(
            "v_before"
        ),
        F.coalesce(F.col("snap_sku"), F.first("first_sku").over(w_first)).alias("key_sku"),
        F.coalesce(F.col("snap_location"), F.first("first_location").over(w_first)).alias("key_location"),
        F.max("max_ts").over(w_prev).alias("max_ts_before"),
        (F.coalesce(F.col("v0"), F.lit(0).cast("bigint")) + F.sum("n").over(Window.partitionBy("record_key"))).alias(
            "key_versions"
        ),
    ]
    return summary.select(*cols)


def _whole_keys(scanned: DataFrame) -> DataFrame:
    """``scanned`` with the columns of ``_segment_entries`` for keys that have one segment and start at zero."""
    whole = Window.partitionBy("record_key", "segment")
    first = _segment_window().rowsBetween(_UNBOUNDED, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    return scanned.select(
        "*",
        *[zero.alias(f"x_{c}") for c in COUNTERS],
        zero.alias("v_before"),
        F.first("sku").over(first).alias("key_sku"),
        F.first("location_id").over(first).alias("key_location"),
        F.lit(None).cast("timestamp").alias("max_ts_before"),
        F.count("*").over(whole).alias("key_versions"),
    )


def stock_changelog(events: DataFrame, initial: DataFrame | None = None, details: bool = False, segmented: bool = True) -> DataFrame:
    """The stock record after every applied event (versions 1..n per key).

    With ``details`` the rows also carry the event's ``log_partition``,
    ``record_ts``, ``event_ts``, ``event_type``, its deltas, the state before it
    (``old_*``), the amounts the zero floor discarded (``clipped_*``) and
    ``is_late``: its event time is before ``latest_before``, the latest event
    time among the key's earlier applied events; ``key_versions`` is the
    key's final version.

    Without ``segmented`` no key may have more than one segment; then one scan does all.
    """
    scanned = scan_segments(events, per_event=True)
    if segmented or initial is not None:
        # The segment scan is read twice (segment summaries first, then every
        # event with its entering state). It is written once to the checkpoint
        # folder, slim columns only and still partitioned by (key, segment), so
        # the log is decoded once and the join below needs no exchange on this side.
        scanned = checkpointed(scanned)
        entries = _segment_entries(_summarise_segments(scanned), initial)
        joined = scanned.join(entries, ["record_key", "segment"])
    else:
        joined = _whole_keys(scanned)
    out = joined.select(
        "*",
        *[(F.col(f"s_{c}") + F.greatest(F.col(f"x_{c}"), -F.col(f"m_{c}"))).alias(c) for c in COUNTERS],
        (F.col("v_before") + F.col("seg_n")).alias("version"),
        F.col("log_offset").alias("last_offset"),
        F.col("event_ts").alias("last_updated"),
    )
    out = with_derived(out.drop("sku", "location_id").withColumnRenamed("key_sku", "sku").withColumnRenamed("key_location", "location_id"))
    if not details:
        return out.select(*schemas.STOCK_COLUMNS)
    for c in COUNTERS:
        old = (F.col(f"s_{c}") - F.col(f"d_{c}")) + F.greatest(F.col(f"x_{c}"), -F.col(f"mp_{c}"))
        out = out.withColumn(f"old_{c}", old)
        out = out.withColumn(f"clipped_{c}", F.col(c) - F.col(f"old_{c}") - F.col(f"d_{c}"))
    out = out.withColumn("latest_before", F.greatest(F.col("prev_max_ts"), F.col("max_ts_before")))
    out = out.withColumn("is_late", F.coalesce(F.col("event_ts") < F.col("latest_before"), F.lit(False)))
    extra = [
        "log_partition",
        "record_ts",
        "event_ts",
        "event_type",
        "event_id",
        "segment",
        *[f"d_{c}" for c in COUNTERS],
        *[f"old_{c}" for c in COUNTERS],
        *[f"clipped_{c}" for c in COUNTERS],
        "latest_before",
        "is_late",
        "key_versions",
    ]
    return out.select(*schemas.STOCK_COLUMNS, *extra)
