"""The landed stock-level topic: compaction, decoding, recovery and checks.

The topic is a keyed changelog of JSON stock records; a null value is a
tombstone that deletes its key. Newest means highest ``log_offset``, then
highest ``log_partition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.functions import expressions as X
from stockpile.operators.fold import assign_segments
from stockpile.operators.segments import previous_in_key

_NUMBER_FIELDS = ("onHand", "reserved", "inTransit", "version", "availableToSell", "totalQuantity")

DECODED_STOCK_COLUMNS = [
    "log_partition",
    "log_offset",
    "record_key",
    "sku",
    "location_id",
    "on_hand",
    "reserved",
    "in_transit",
    "last_updated",
    "version",
    "available_to_sell",
    "total_quantity",
    "parse_error",
]


# The newest state of a key: a decoded stock record or a tombstone, and its position in the topic.
KEY_STATES = (
    "record_key string, log_partition int, log_offset long, sku string, location_id string, on_hand long, reserved long, in_transit long, "
    "last_updated timestamp, version long, available_to_sell long, total_quantity long, tombstone boolean"
)


def _newest(order_cols=("log_offset", "log_partition")) -> F.Column:
    return F.struct(*[F.col(c) for c in order_cols])


def compact_latest(topic: DataFrame) -> DataFrame:
    """Newest record per key; keys whose newest record is a tombstone are dropped.

    A grouped ``max_by`` combines map-side, so a hot key costs one partial row
    per input split rather than one task holding all its records. Malformed
    values are records like any other and are kept as they are.
    """
    latest = topic.groupBy("record_key").agg(
        F.max_by(F.struct("log_partition", "log_offset", "value", "record_ts"), _newest()).alias("r")
    )
    return latest.select("record_key", "r.log_partition", "r.log_offset", "r.value", "r.record_ts").where(
        F.col("value").isNotNull()
    )


def decode_stock_topic(topic: DataFrame) -> DataFrame:
    """Typed stock columns for every record with a value.

    ``parse_error`` is ``malformed_json`` when the value is not a JSON object or
    a present field has the wrong kind (a counter that is not an integer, a
    time that is neither decimal epoch seconds nor ISO-8601 with a zone); the
    decoded columns are then null. Missing fields give null.
    """
    records = topic.where(F.col("value").isNotNull()).withColumn("_v", X.parse_json_variant(F.col("value")))
    v = F.col("_v")
    numbers = {name: X.integer_field(v, name, quoted=False) for name in _NUMBER_FIELDS}
    last_updated, bad_time = X.instant_field(v, "lastUpdated")
    sku, bad_sku = X.text_field(v, "sku")
    location_id, bad_location = X.text_field(v, "locationId")
    bad = ~X.is_json_object(F.col("value"), v) | bad_time | bad_sku | bad_location
    for _, flag in numbers.values():
        bad = bad | flag
    fields = {
        "sku": sku,
        "location_id": location_id,
        "on_hand": numbers["onHand"][0],
        "reserved": numbers["reserved"][0],
        "in_transit": numbers["inTransit"][0],
        "last_updated": last_updated,
        "version": numbers["version"][0],
        "available_to_sell": numbers["availableToSell"][0],
        "total_quantity": numbers["totalQuantity"][0],
    }
    with_error = records.withColumn("parse_error", F.when(bad, F.lit("malformed_json")))
    ok = F.col("parse_error").isNull()
    decoded = F.struct(
        "log_partition",
        "log_offset",
        "record_key",
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()],
        "parse_error",
    )
    # Same barrier as in event decoding: later filters stay above the parse.
    return with_error.select(F.inline(F.array(decoded)))


def key_states(topic: DataFrame) -> DataFrame:
    """The topic's tombstones and well-formed records in decoded columns; malformed records are left out."""
    decoded = decode_stock_topic(topic).where(F.col("parse_error").isNull()).drop("parse_error")
    tombstones = topic.where(F.col("value").isNull()).select(
        "log_partition", "log_offset", "record_key", F.lit(True).alias("tombstone")
    )
    return decoded.withColumn("tombstone", F.lit(False)).unionByName(tombstones, allowMissingColumns=True)


def newest_states(states: DataFrame) -> DataFrame:
    """The newest of each key's states, tombstones included; columns as in ``KEY_STATES``."""
    others = [column.split()[0] for column in KEY_STATES.split(", ")[1:]]
    latest = states.groupBy("record_key").agg(F.max_by(F.struct(*others), _newest()).alias("r"))
    return latest.select("record_key", "r.*")


def stock_of_states(newest: DataFrame) -> DataFrame:
    """Stock rows of the keys whose newest state is no tombstone; ``last_offset`` is that record's offset."""
    return newest.where(~F.col("tombstone")).withColumnRenamed("log_offset", "last_offset").select(*schemas.STOCK_COLUMNS)


def state_recovery(topic: DataFrame) -> DataFrame:
    """Stock state as a replay of the topic leaves it.

    Per key the newest of its tombstones and well-formed records decides:
    a tombstone deletes the key, a record gives its decoded stock columns.
    """
    return stock_of_states(newest_states(key_states(topic)))


def highest_versions(decoded: DataFrame) -> DataFrame:
    """Per key the decoded record with the highest version."""
    columns = [c for c in schemas.STOCK_COLUMNS if c not in ("record_key", "last_offset")]
    latest = decoded.groupBy("record_key").agg(F.max_by(F.struct(*columns), "version").alias("r"))
    return latest.select("record_key", "r.*")


def version_gap_report(decoded: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Records whose version is not the previous record's version + 1.

    ``kind`` is ``gap`` (larger), ``repeat`` (equal) or ``regress`` (smaller).
    Input: decoded topic records without parse error. ``plan`` splits hot keys
    into offset segments (see ``fold.plan_segments``).
    """
    rows = assign_segments(decoded.select("record_key", "log_offset", "log_partition", "version"), plan)
    with_prev = previous_in_key(rows, ["log_offset", "version"])
    expected = F.col("prev_version") + 1
    return (
        with_prev.where(F.col("prev_log_offset").isNotNull() & ~F.col("version").eqNullSafe(expected))
        .select(
            "record_key",
            "log_offset",
            F.col("prev_log_offset").alias("prev_offset"),
            "prev_version",
            "version",
            F.when(F.col("version") > expected, "gap")
            .when(F.col("version") == F.col("prev_version"), "repeat")
            .when(F.col("version") < F.col("prev_version"), "regress")
            .alias("kind"),
        )
    )
