"""Stock at the end of every hour or day of arrival, from summaries instead of single events.

A key's events that follow one another in the log and arrived in the same
period form a run. A run acts on a counter as ``x -> max(x + a, a - m)``, where
``a`` is the sum of its deltas and ``m`` the least of its running sums, and runs
in log order compose to the same form: the sum of all ``a``, and the least of
the running sums over all of them. So a few numbers per run replace its events.

Arrival times may fall while log positions rise. What had arrived by the end
of a day is then not a stretch of the log but a choice of runs, another one
each day. ``stock_by_arrival`` hangs such a key's runs into a tree in log order. Every
node keeps one summary for each day on which something below it arrived, so a
late run only renews the nodes above it, and the top node tells the stock of
every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.functions.sizing import broadcast_if_small
from stockpile.operators.fold import COUNTERS, ORDER, scan_segments, with_derived
from stockpile.session import checkpointed

FANOUT = 16
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_SUMMARY = [*[f"{kind}_{c}" for c in COUNTERS for kind in "am"], "n", "sku", "location_id", "last_updated", "last_offset"]


def summarise_runs(events: DataFrame, period: Column) -> DataFrame:
    """One row per run of fold input: ``record_key, segment, run, period`` and its summary."""
    log_order = Window.partitionBy("record_key", "segment").orderBy(*ORDER)
    scanned = scan_segments(events.withColumn("period", period), per_event=False)
    begins = F.coalesce(F.lag("period").over(log_order) != F.col("period"), F.lit(True)).cast("bigint")
    order = F.struct(*ORDER)
    summaries = []
    for c in COUNTERS:
        before = F.min_by(F.col(f"s_{c}") - F.col(f"d_{c}"), order)
        summaries += [F.sum(f"d_{c}").alias(f"a_{c}"), (F.min(f"s_{c}") - before).alias(f"m_{c}")]
    return (
        scanned.withColumn("begins", begins).withColumn("run", F.sum("begins").over(log_order.rowsBetween(*_SO_FAR)) - 1)
        .groupBy("record_key", "segment", "run", "period")
        .agg(
            *summaries, F.count("*").alias("n"), F.min_by("sku", order).alias("sku"), F.min_by("location_id", order).alias("location_id"),
            F.max_by("event_ts", order).alias("last_updated"), F.max("log_offset").alias("last_offset"),
        )
    )


def _with_running(summaries: DataFrame, window: Window) -> DataFrame:
    """Add ``s_<counter>`` and ``low_<counter>``: the sum and least running sum of all summaries so far in ``window``."""
    window = window.rowsBetween(*_SO_FAR)
    sums = summaries.select("*", *[F.sum(f"a_{c}").over(window).alias(f"s_{c}") for c in COUNTERS])
    lows = [F.min(F.col(f"s_{c}") - F.col(f"a_{c}") + F.col(f"m_{c}")).over(window).alias(f"low_{c}") for c in COUNTERS]
    return sums.select("*", *lows)


def _composed(running: DataFrame, keys: list[str], place: str) -> DataFrame:
    """One summary per ``keys`` from those of ``_with_running``, which follow one another by ``place``."""
    counters = [column for c in COUNTERS for column in (F.sum(f"a_{c}").alias(f"a_{c}"), F.min(f"low_{c}").alias(f"m_{c}"))]
    return running.groupBy(*keys).agg(
        *counters, F.sum("n").alias("n"), F.min_by("sku", place).alias("sku"), F.min_by("location_id", place).alias("location_id"),
        F.max_by("last_updated", place).alias("last_updated"), F.max("last_offset").alias("last_offset"),
    )


def _counter(c: str, entering: Column | None = None) -> Column:
    """A counter after all that ``s`` and ``low`` cover, from the value before it (zero for a new key)."""
    start = F.lit(0).cast("bigint") if entering is None else F.coalesce(entering, F.lit(0).cast("bigint"))
    return F.col(f"s_{c}") + F.greatest(start, -F.col(f"low_{c}"))


def stock_after_runs(runs: DataFrame, segmented: bool) -> DataFrame:
    """The stock record after every run, in log order, with the run's ``period``.

    ``segmented`` tells whether any key has more than one segment. If so, the runs
    are read twice, once for the stock that enters each segment, so that no
    key's runs have to be scanned in one task.
    """
    within = Window.partitionBy("record_key", "segment").orderBy("run")
    if segmented:
        runs = checkpointed(runs)
    states = _with_running(runs, within).withColumn("version", F.sum("n").over(within.rowsBetween(*_SO_FAR)))
    first = [F.first(name).over(within.rowsBetween(*_SO_FAR)).alias(name) for name in ("sku", "location_id")]
    entering = {c: None for c in COUNTERS}
    states = states.select(*[c for c in states.columns if c not in ("sku", "location_id")], *first)
    if segmented:
        across = Window.partitionBy("record_key").orderBy("segment")
        segments = _with_running(_composed(_with_running(runs, within), ["record_key", "segment"], "run"), across)
        entries = segments.select(
            "record_key", "segment", *[F.lag(_counter(c)).over(across).alias(f"x_{c}") for c in COUNTERS],
            (F.sum("n").over(across.rowsBetween(*_SO_FAR)) - F.col("n")).alias("earlier"),
            *[F.first(name).over(across.rowsBetween(*_SO_FAR)).alias(f"key_{name}") for name in ("sku", "location_id")],
        )
        states = states.join(entries, ["record_key", "segment"]).withColumns(
            {"version": F.col("version") + F.col("earlier"), "sku": F.col("key_sku"), "location_id": F.col("key_location_id")}
        )
        entering = {c: F.col(f"x_{c}") for c in COUNTERS}
    counters = {c: _counter(c, entering[c]) for c in COUNTERS}
    return with_derived(states.withColumns(counters)).select("period", *schemas.STOCK_COLUMNS)


def last_per_period(states: DataFrame) -> DataFrame:
    """The record with the highest version of every key and ``period``."""
    record = F.struct(*[c for c in schemas.STOCK_COLUMNS if c != "record_key"])
    return states.groupBy("record_key", "period").agg(F.max_by(record, "version").alias("r")).select("period", "record_key", "r.*")


def keys_with_falling_periods(runs: DataFrame) -> DataFrame:
    """Keys of which some event arrived in an earlier period than one before it in the log."""
    place = F.struct("segment", "run")
    stretches = runs.groupBy("record_key", "period").agg(F.min(place).alias("begins"), F.max(place).alias("ends"))
    earlier = F.lag("ends").over(Window.partitionBy("record_key").orderBy("period"))
    return stretches.withColumn("earlier", earlier).where("earlier > begins").select("record_key").distinct()


def stock_by_arrival(runs: DataFrame) -> DataFrame:
    """For every key and ``period`` with arrivals, the stock over all events that had arrived by its end."""
    span = FANOUT
    while span <= (runs.agg(F.max("run")).first()[0] or 0):
        span *= FANOUT
    nodes = runs.select("record_key", (F.col("segment") * span + F.col("run")).alias("place"), "period", *_SUMMARY)
    last = nodes.agg(F.max("place")).first()[0] or 0
    while True:
        nodes = checkpointed(_level_above(nodes))
        last //= FANOUT
        if not last:
            break
    totals = nodes.withColumnsRenamed({**{f"a_{c}": f"s_{c}" for c in COUNTERS}, **{f"m_{c}": f"low_{c}" for c in COUNTERS}, "n": "version"})
    return with_derived(totals.withColumns({c: _counter(c) for c in COUNTERS})).select("period", *schemas.STOCK_COLUMNS)


def _level_above(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes(record_key, place, period, ...)``, with a summary for every period that changes them."""
    parent = F.floor(F.col("place") / FANOUT).alias("parent")
    summary = F.struct(*_SUMMARY).alias("summary")
    changes = nodes.select("record_key", parent, "period").distinct()
    children = nodes.select("record_key", parent, "place").distinct()
    known = changes.join(children, ["record_key", "parent"]).join(nodes.select("record_key", "place", "period", summary), ["record_key", "place", "period"], "left")
    # A child without arrivals in a period keeps its summary of the last one that had some.
    so_far = Window.partitionBy("record_key", "parent", "place").orderBy("period").rowsBetween(*_SO_FAR)
    filled = known.withColumn("summary", F.last("summary", ignorenulls=True).over(so_far)).where("summary is not null")
    in_order = Window.partitionBy("record_key", "parent", "period").orderBy("place")
    running = _with_running(filled.select("record_key", "parent", "period", "place", "summary.*"), in_order)
    return _composed(running, ["record_key", "parent", "period"], "place").withColumnRenamed("parent", "place")


def stock_at_period_ends(events: DataFrame, period: Column, segmented: bool) -> DataFrame:
    """Stock of every key at the end of every ``period`` in which some of its events arrived.

    It is the stock over the events that had arrived by then, whatever their order in the log.
    """
    runs = checkpointed(summarise_runs(events, period))
    falling = checkpointed(keys_with_falling_periods(runs))
    if falling.isEmpty():
        return last_per_period(stock_after_runs(runs, segmented))
    falling = broadcast_if_small(falling)
    steady = last_per_period(stock_after_runs(runs.join(falling, "record_key", "left_anti"), segmented))
    return steady.unionByName(stock_by_arrival(checkpointed(runs.join(falling, "record_key", "left_semi"))))
