"""Decode, time-stamp, validate and split inventory events.

These are row-local projections and filters: they never shuffle, so they run
inside the scan stage and feed the stock fold's single exchange. Copies of one
log record (rows repeating ``log_partition``, ``log_offset``) are only removed
where a function says so; the fold removes them in its own sort instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.functions import expressions as X
from stockpile.sources.tables import distinct_records, spread_input

PAYLOAD_FIELDS = [
    "eventId", "eventType", "sku", "locationId", "quantityDelta", "sourceSystem", "timestamp", "correlationId", "userId", "reason"
]
DECODED_COLUMNS = schemas.EVENT_COLUMNS + ["decode_error"]
VALIDATED_COLUMNS = schemas.EVENT_COLUMNS + ["reject_reason"]
DEAD_LETTER_COLUMNS = schemas.EVENT_COLUMNS + ["value", "reject_reason"]


def decode_events(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode each record's JSON payload into the ten typed event fields.

    ``decode_error`` is ``null_event`` for a tombstone, ``malformed_json`` for
    text that is not one JSON object or has a quantity or time that cannot be
    converted, ``unknown_event_type`` for a type outside the nine names, else
    null. Rows with a decode error carry null payload columns. A missing or
    null quantity becomes 0; unknown fields are ignored.
    """
    value, v, text = F.col("value"), F.col("_v"), F.col("_text")
    parsed = records.withColumn("_v", X.parse_json_variant(value))
    # Each step is a column of its own, so what several later ones need is computed once.
    texts = parsed.withColumn("_text", X.variant_texts(v, PAYLOAD_FIELDS))
    quantity, _ = X.integer_field(v, "quantityDelta", text=text["quantityDelta"])
    event_ts, _ = X.instant_field(v, "timestamp", text=text["timestamp"])
    typed = texts.withColumns({"_quantity": quantity, "_event_ts": event_ts})
    bad_quantity = text["quantityDelta"].isNotNull() & F.col("_quantity").isNull()
    bad_ts = text["timestamp"].isNotNull() & F.col("_event_ts").isNull()
    event_type = text["eventType"]

    decode_error = (
        F.when(X.is_null_payload(value), F.lit("null_event"))
        .when(~X.is_json_object(value, v) | bad_quantity | bad_ts, F.lit("malformed_json"))
        .when(event_type.isNotNull() & ~X.is_known_event_type(event_type), F.lit("unknown_event_type"))
    )
    fields = {
        "event_id": text["eventId"],
        "event_type": event_type,
        "sku": text["sku"],
        "location_id": text["locationId"],
        "quantity_delta": F.coalesce("_quantity", F.lit(0).cast("bigint")),
        "source_system": text["sourceSystem"],
        "event_ts": F.col("_event_ts"),
        "correlation_id": text["correlationId"],
        "user_id": text["userId"],
        "reason": text["reason"],
    }
    with_error = typed.withColumn("decode_error", decode_error)
    ok = F.col("decode_error").isNull()
    decoded = F.struct(
        "log_partition",
        "log_offset",
        "record_key",
        "record_ts",
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()],
        "decode_error",
        *(["value"] if keep_value else []),
    )
    # Emitting the decoded row through a generator keeps later filters on
    # decoded columns above it: pushed below, each reference would inline and
    # re-run the JSON parse.
    return with_error.select(F.inline(F.array(decoded)))


def assign_event_time(decoded: DataFrame) -> DataFrame:
    """Event time = payload time, else the record's arrival time (never the wall clock).

    ``event_millis`` is whole milliseconds since 1970, rounded down, negative
    before 1970. Pre-1970 events are kept.
    """
    return decoded.withColumn("event_time", F.coalesce(F.col("event_ts"), F.col("record_ts"))).withColumn(
        "event_millis", F.unix_millis(F.col("event_time"))
    )


def reject_reason() -> F.Column:
    """First failing check wins; null when the event is valid."""
    return (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(X.is_blank(F.col("event_id")), F.lit("missing_event_id"))
        .when(X.is_blank(F.col("sku")), F.lit("missing_sku"))
        .when(X.is_blank(F.col("location_id")), F.lit("missing_location_id"))
        .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
    )


def validate_events(decoded: DataFrame, keep_value: bool = False) -> DataFrame:
    """Attach ``reject_reason`` to every decoded record (exactly one outcome each)."""
    cols = VALIDATED_COLUMNS + (["value"] if keep_value else [])
    return decoded.withColumn("reject_reason", reject_reason()).select(*cols)


def valid_events(validated: DataFrame) -> DataFrame:
    """The valid side of the split, with ``event_ts`` filled by the event time."""
    return validated.where(F.col("reject_reason").isNull()).withColumn(
        "event_ts", F.coalesce(F.col("event_ts"), F.col("record_ts"))
    ).select(*schemas.EVENT_COLUMNS)


def dead_letters(validated_with_value: DataFrame) -> DataFrame:
    """The rejected side: each rejected record under its original key, with raw payload and reason."""
    return validated_with_value.where(F.col("reject_reason").isNotNull()).select(*DEAD_LETTER_COLUMNS)


def skip_failed_events(valid: DataFrame, max_abs_quantity: int = schemas.MAX_ABS_QUANTITY) -> DataFrame:
    """Keyed valid events whose quantity is beyond the safe range; the fold skips them."""
    return valid.where(
        F.col("record_key").isNotNull() & ~X.abs_quantity_in_range(F.col("quantity_delta"), max_abs_quantity)
    ).select(
        "log_partition",
        "log_offset",
        "record_key",
        "event_id",
        "event_type",
        "quantity_delta",
        F.lit(schemas.QUANTITY_OUT_OF_RANGE).alias("fail_reason"),
    )


def applicable_events(valid: DataFrame, max_abs_quantity: int = schemas.MAX_ABS_QUANTITY) -> DataFrame:
    """Keyed valid events the fold applies: non-null key, quantity within range."""
    return valid.where(
        F.col("record_key").isNotNull() & X.abs_quantity_in_range(F.col("quantity_delta"), max_abs_quantity)
    )


def event_deltas(events: DataFrame) -> DataFrame:
    """Add the signed changes of on-hand, reserved and in-transit stock."""
    t, q = F.col("event_type"), F.col("quantity_delta")
    return (
        events.withColumn("d_on_hand", X.on_hand_delta(t, q))
        .withColumn("d_reserved", X.reserved_delta(t, q))
        .withColumn("d_in_transit", X.in_transit_delta(t, q))
    )


def validated_log(records: DataFrame, keep_value: bool = False, distinct: bool = True) -> DataFrame:
    """Records → decoded → validated, one row per log record when ``distinct``.

    Landed copies are whole-row duplicates, so they are removed after decoding:
    the de-duplicating shuffle then carries only the decoded columns a query
    uses (and only the rows it keeps, when a filter follows), never the raw
    payloads.
    """
    validated = validate_events(decode_events(spread_input(records), keep_value=keep_value), keep_value=keep_value)
    return distinct_records(validated) if distinct else validated


def derive_record_key(valid: DataFrame) -> DataFrame:
    """The producer key ``sku:locationId`` and whether it matches the record key."""
    derived = X.record_key_of(F.col("sku"), F.col("location_id"))
    return valid.select(
        "log_partition",
        "log_offset",
        "record_key",
        derived.alias("derived_key"),
        F.coalesce(derived == F.col("record_key"), F.lit(False)).alias("matches"),
    )
