"""Planning reports: sales velocity, reordering, open transfers and orders, demand, parity.

Event inputs are first arrivals (``dedup_events``), so redelivered events count
once. Every report is a grouped aggregate that combines map-side, and joins
are by key. Points in time are arguments; nothing reads the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.functions import expressions as X
from stockpile.functions.sizing import broadcast_if_small
from stockpile.operators.allocation import allocate, with_stretch
from stockpile.operators.decode import reject_reason
from stockpile.plans.monitoring import instant_micros
from stockpile.plans.reports import daily_demand, transfer_reconciliation
from stockpile.session import checkpointed

DAY_MICROS = 86_400_000_000
VELOCITY_COLUMNS = ("sold_7d", "sold_28d", "fulfilled_7d", "fulfilled_28d")

# Days after which a past day's demand counts half, and factors on the forecast;
# a back-test over the last known week picks one pair.
HALF_LIVES = (3, 7, 14, 28, 56)
FACTORS = (0.6, 0.8, 1.0)


def _units(condition: Column) -> Column:
    """Sum of |quantity| over the rows that meet ``condition``, 0 when there are none."""
    return F.coalesce(F.sum(F.when(condition, F.abs("quantity_delta"))), F.lit(0).cast("bigint"))


def stock_velocity(deduped: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Units sold and fulfilled per key over the 7 and 28 days before ``as_of``.

    Days are 24 hours of event time, so late events count where they happened.
    Keys with neither sales nor fulfilments in the 28 days have no row.
    """
    end = instant_micros(as_of)
    at = F.unix_micros("event_ts")
    recent = deduped.where(
        F.col("event_type").isin("SALE", "FULFILLMENT")
        & X.abs_quantity_in_range(F.col("quantity_delta"))
        & (at >= end - 28 * DAY_MICROS)
        & (at < end)
    )
    sale, last_week = F.col("event_type") == "SALE", at >= end - 7 * DAY_MICROS
    return recent.groupBy("record_key").agg(
        _units(sale & last_week).alias("sold_7d"),
        _units(sale).alias("sold_28d"),
        _units(~sale & last_week).alias("fulfilled_7d"),
        _units(~sale).alias("fulfilled_28d"),
    )


def reorder_candidates(stock: DataFrame, reorder_points: DataFrame, velocity: DataFrame) -> DataFrame:
    """Keys with less available to sell than their location's ``min_available``, and their recent sales.

    Locations compare exactly; those without a reorder point give no rows. Keys
    without recent sales stay, with zeros.
    """
    points = broadcast_if_small(reorder_points.select("location_id", "min_available"))
    low = stock.join(points, "location_id").where(F.col("available_to_sell") < F.col("min_available"))
    return low.join(velocity, "record_key", "left").select(
        "record_key",
        "sku",
        "location_id",
        "available_to_sell",
        "min_available",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in VELOCITY_COLUMNS],
    )


def transfer_aging(deduped: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Transfers with units still open, and whole days since their first outbound event.

    ``as_of`` only sets the age, which is negative for a later departure.
    Transfers that have only inbound events are left out.
    """
    sent = deduped.where(
        (F.col("event_type") == "TRANSFER_OUT")
        & F.col("correlation_id").isNotNull()
        & X.abs_quantity_in_range(F.col("quantity_delta"))
    )
    first = F.min(F.struct("event_ts", "log_offset", "log_partition", "record_key", "location_id")).alias("first")
    still_open = transfer_reconciliation(deduped).where(F.col("open_units") > 0)
    age = F.lit(instant_micros(as_of)) - F.unix_micros("first.event_ts")
    whole_days = F.call_function("div", age - F.pmod(age, F.lit(DAY_MICROS)), F.lit(DAY_MICROS))
    return still_open.join(sent.groupBy("correlation_id").agg(first), "correlation_id").select(
        "correlation_id",
        "first.record_key",
        F.col("first.location_id").alias("from_location"),
        F.col("first.event_ts").alias("first_out_ts"),
        whole_days.alias("age_days"),
        "out_units",
        "in_units",
        "open_units",
    )


def order_reservations(shop_events: DataFrame) -> DataFrame:
    """Units reserved, released, fulfilled and still open per shop order and SKU.

    Input: the normalised online-shop feed, copies allowed. Within an order and
    SKU each event id counts once, as it first arrived, so re-sent messages add
    nothing. ``open_units`` is negative when more was settled than reserved.
    """
    checked = shop_events.withColumn("decode_error", F.lit(None).cast("string"))
    settled = checked.where(
        reject_reason().isNull()
        & F.col("event_type").isin("RESERVATION", "RELEASE", "FULFILLMENT")
        & F.col("correlation_id").isNotNull()
        & X.abs_quantity_in_range(F.col("quantity_delta"))
    )
    at = F.coalesce("event_ts", "record_ts").alias("event_ts")
    first = F.min(F.struct("log_offset", "event_type", "quantity_delta", at)).alias("first")
    once = settled.groupBy(F.col("correlation_id").alias("order_id"), "sku", "event_id").agg(first)
    kind = F.col("event_type")
    return (
        once.select("order_id", "sku", "first.*")
        .groupBy("order_id", "sku")
        .agg(
            _units(kind == "RESERVATION").alias("reserved"),
            _units(kind == "RELEASE").alias("released"),
            _units(kind == "FULFILLMENT").alias("fulfilled"),
            F.min(F.when(kind == "RESERVATION", F.col("event_ts"))).alias("reserved_at"),
        )
        .withColumn("open_units", F.col("reserved") - F.col("released") - F.col("fulfilled"))
        .select("order_id", "sku", "reserved", "released", "fulfilled", "open_units", "reserved_at")
    )


def stock_parity(replayed: DataFrame, published: DataFrame) -> DataFrame:
    """Replayed stock beside the state a running service published, one row per key of either.

    ``status`` is ``log_only``, ``topic_only``, ``equal`` (all three counters
    agree) or ``different``.
    """
    counters = ("on_hand", "reserved", "in_transit")
    ours = replayed.select("record_key", *counters, F.lit(True).alias("in_log"))
    theirs = published.select("record_key", *[F.col(c).alias(f"topic_{c}") for c in counters], F.lit(True).alias("in_topic"))
    agree = F.lit(True)
    for c in counters:
        agree = agree & F.col(c).eqNullSafe(F.col(f"topic_{c}"))
    status = (
        F.when(F.col("in_topic").isNull(), "log_only")
        .when(F.col("in_log").isNull(), "topic_only")
        .when(agree, "equal")
        .otherwise("different")
    )
    return ours.join(theirs, "record_key", "full").select(
        "record_key", status.alias("status"), *counters, *[f"topic_{c}" for c in counters]
    )


def _weekly_rate(age: Column, half_life: int, first_age: Column) -> Column:
    """Demand of a week at the weighted daily mean; a day's weight halves every ``half_life`` days."""
    r = 0.5 ** (1 / half_life)
    weights = r * (1 - F.pow(F.lit(r), F.greatest(first_age, F.lit(7)))) / (1 - r)
    return 7 * F.coalesce(F.sum(F.when(age > 0, F.col("demand") * F.pow(F.lit(r), age))), F.lit(0.0)) / weights


def demand_forecast(deduped_before: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Expected units sold and fulfilled per key over the seven days from ``as_of`` on.

    ``deduped_before`` holds the first arrivals among records received before
    ``as_of``. A key's forecast is its exponentially weighted daily demand times
    seven. How fast old days fade, and a factor that damps the forecast where
    demand is sporadic, are those with the least total error in forecasting the
    last known week from the days before it. Keys without past demand have no row.
    """
    day = F.date_from_unix_date(F.lit(instant_micros(as_of) // DAY_MICROS))
    daily = (
        daily_demand(deduped_before)
        .select("record_key", F.date_diff(day, "event_date").alias("age"), (F.col("sold") + F.col("fulfilled")).alias("demand"))
        .where((F.col("age") > 0) & (F.col("demand") > 0))
    )
    age, first_age = F.col("age"), F.max("age")
    keys = checkpointed(
        daily.groupBy("record_key").agg(
            F.coalesce(F.sum(F.when(age <= 7, F.col("demand"))), F.lit(0)).alias("last_week"),
            first_age.alias("first_age"),
            *[_weekly_rate(age, h, first_age).alias(f"next_{h}") for h in HALF_LIVES],
            *[_weekly_rate(age - 7, h, first_age - 7).alias(f"past_{h}") for h in HALF_LIVES],
        )
    )
    choices = [(h, f) for h in HALF_LIVES for f in FACTORS]
    errors = (
        keys.where(F.col("first_age") > 7)
        .agg(*[F.sum(F.abs(f * F.col(f"past_{h}") - F.col("last_week"))) for h, f in choices])
        .first()
    )
    half_life, factor = min(zip(errors, choices), key=lambda e: e[0] or 0.0)[1]
    return keys.select("record_key", (factor * F.col(f"next_{half_life}")).alias("forecast_units"))


def order_sourcing(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Which location ships how many units of each open order, and how many have to wait (null location).

    ``orders`` is ``order_reservations``; the oldest reservation of a SKU is served first, from the location with the most
    to sell, each in full before the next.
    """
    demand = orders.where("open_units > 0").select("sku", "order_id", "reserved_at", "open_units")
    demand = with_stretch(demand, "sku", [F.col("reserved_at"), F.col("order_id")], "open_units", "demand").drop("open_units", "reserved_at")
    supply = stock.where("available_to_sell > 0").select("sku", "location_id", "available_to_sell")
    supply = with_stretch(supply, "sku", [F.desc("available_to_sell"), F.col("location_id")], "available_to_sell", "supply")
    shipped = allocate(demand, supply.drop("available_to_sell"), "sku")
    had = supply.groupBy("sku").agg(F.max("supply_to").alias("had"))
    missing = F.col("demand_to") - F.greatest("demand_from", F.coalesce("had", F.lit(0)))
    waiting = demand.join(had, "sku", "left").withColumn("units", missing).where("units > 0").withColumn("location_id", F.lit(None).cast("string"))
    columns = ["order_id", "sku", "location_id", "units"]
    return shipped.select(columns).unionByName(waiting.select(columns))


def stock_rebalancing(stock: DataFrame, points: DataFrame) -> DataFrame:
    """Transfers between locations that bring keys up to their location's reorder point from keys above theirs.

    Per SKU the largest lack is filled first, from the largest surplus; no giver falls below its own reorder point.
    """
    points = points.where("min_available is not null").select("location_id", F.greatest("min_available", F.lit(0)).alias("wanted"))
    spare = F.col("available_to_sell") - F.col("wanted")
    keys = checkpointed(stock.join(broadcast_if_small(points), "location_id").select("sku", "record_key", "location_id", spare.alias("spare")))
    lacking = keys.where("spare < 0").select("sku", F.col("record_key").alias("to_key"), F.col("location_id").alias("to_location"), (-F.col("spare")).alias("lack"))
    giving = keys.where("spare > 0").select("sku", F.col("record_key").alias("from_key"), F.col("location_id").alias("from_location"), "spare")
    demand = with_stretch(lacking, "sku", [F.desc("lack"), F.col("to_key")], "lack", "demand")
    supply = with_stretch(giving, "sku", [F.desc("spare"), F.col("from_key")], "spare", "supply")
    return allocate(demand, supply, "sku").select("sku", "from_key", "to_key", "from_location", "to_location", "units")
