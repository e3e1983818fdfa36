"""Column expressions shared by batch and streaming code.

Everything here is a built-in Spark expression, so it stays inside the JVM and
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpile import schemas

# Java's Character.isWhitespace: the producers validate with String.isBlank, so
# tabs, newlines, U+001C-001F and Unicode space separators are blank, but the
# no-break spaces U+00A0, U+2007 and U+202F are not.
_BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"

# A JSON integer as text, e.g. 12 or "-3" (a quoted integer is accepted too).
_INTEGER_PATTERN = r"^-?[0-9]+$"

# A decimal number of epoch seconds as text, e.g. 1770481532.531279581.
_EPOCH_SECONDS_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"

# ISO-8601 instant with an explicit zone, e.g. 2026-02-25T13:40:32.266672226Z; years beyond 9999 carry a sign.
_ISO_INSTANT_PATTERN = r"^([0-9]{4}|-[0-9]{4,6}|\+[0-9]{5,6})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$"

_MICROS_PER_SECOND = 1_000_000


def is_blank(col: Column) -> Column:
    """True when ``col`` is null, empty or only Java white space."""
    return col.isNull() | col.rlike(_BLANK_PATTERN)


def is_null_payload(value: Column) -> Column:
    """A tombstone: null, empty or white-space-only text, or the JSON literal null."""
    return value.isNull() | value.rlike(_BLANK_PATTERN) | value.rlike(r"\A\s*null\s*\z")


def parse_json_variant(value: Column) -> Column:
    """Parse JSON text once into a VARIANT that holds it as the only element of an array.

    The parser stops after the first complete value; within an array, most of what
    may follow it makes the text invalid or adds an element (``is_json_object``
    finds the rest). Null when the text is not valid JSON.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def is_json_object(value: Column, variant: Column) -> Column:
    """The text is one JSON object and nothing else."""
    alone = F.try_variant_get(variant, "$[1]", "variant").isNull()
    # Text that closes the array by itself hides what follows from the parser. It does not close an object as well.
    may_close = value.rlike(r"\}\s*\]")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return variant.isNotNull() & value.rlike(r"\A\s*\{") & alone & (~may_close | in_object)


def field_kind(variant: Column, field: str) -> Column:
    """The JSON kind of a field as a type name, e.g. STRING, BIGINT or DECIMAL(2,1); null when it is missing."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$[0].{field}", "variant"))


def text_field(variant: Column, field: str) -> tuple[Column, Column]:
    """(value, bad) for a field that has to be a JSON string if it is present."""
    text = variant_text(variant, field)
    return text, text.isNotNull() & (field_kind(variant, field) != "STRING")


def variant_text(variant: Column, field: str) -> Column:
    """A field as text: strings unquoted, other scalars as their JSON text."""
    return F.try_variant_get(variant, f"$[0].{field}", "string")


def variant_texts(variant: Column, fields: list[str]) -> Column:
    """A struct of fields as text (``variant_text``), taken from the object in one go."""
    return F.try_variant_get(variant, "$[0]", f"struct<{', '.join(f'`{field}`: string' for field in fields)}>")


def integer_field(variant: Column, field: str, quoted: bool = True, text: Column | None = None) -> tuple[Column, Column]:
    """(value, bad) for a 64-bit integer field, whose ``text`` may be given if it has been taken already.

    ``value`` is null when the field is missing or null. ``bad`` is true when
    it is present but not an integer within 64 bits (a quoted integer counts
    only if ``quoted``; fractions such as 5.0, exponents, words and booleans do not).
    """
    text = variant_text(variant, field) if text is None else text
    kinds = ("BIGINT", "STRING") if quoted else ("BIGINT",)
    value = F.when(text.rlike(_INTEGER_PATTERN) & field_kind(variant, field).isin(*kinds), text.try_cast("bigint"))
    bad = text.isNotNull() & value.isNull()
    return value, bad


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Decimal epoch seconds to a timestamp; digits below the microsecond are cut off."""
    whole = seconds.try_cast("bigint")
    fraction_micros = ((seconds - whole) * _MICROS_PER_SECOND).try_cast("bigint")
    micros = F.try_add(F.try_multiply(whole, F.lit(_MICROS_PER_SECOND)), fraction_micros)
    return F.timestamp_micros(micros)


def instant_field(variant: Column, field: str, text: Column | None = None) -> tuple[Column, Column]:
    """(timestamp, bad) for an instant given as ISO-8601 text or epoch seconds; ``text`` as in ``integer_field``.

    ISO text must carry a zone; a JSON number (not a quoted one) is read
    exactly as decimal seconds, never through a double. Sub-microsecond digits
    are cut off.
    """
    text = variant_text(variant, field) if text is None else text
    seconds = F.try_variant_get(variant, f"$[0].{field}", "decimal(38,18)")
    is_number = ~field_kind(variant, field).isin("STRING", "BOOLEAN")
    from_iso = F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
    from_epoch = F.when(text.rlike(_EPOCH_SECONDS_PATTERN) & is_number, epoch_seconds_to_timestamp(seconds))
    value = F.coalesce(from_iso, from_epoch)
    bad = text.isNotNull() & value.isNull()
    return value, bad


def is_known_event_type(col: Column) -> Column:
    return col.isin(*schemas.EVENT_TYPES)


def abs_quantity_in_range(quantity: Column, limit: int = schemas.MAX_ABS_QUANTITY) -> Column:
    """|q| <= limit, written without abs() so that -2^63 does not overflow."""
    return quantity.between(-limit, limit)


def on_hand_delta(event_type: Column, q: Column) -> Column:
    """Signed change of on-hand stock for one event (zero for FULFILLMENT)."""
    a = F.abs(q)
    return (
        F.when(event_type.isin("RECEIPT", "RETURN", "ADJUSTMENT", "TRANSFER_IN"), q)
        .when(event_type.isin("TRANSFER_OUT", "SALE", "RESERVATION"), -a)
        .when(event_type == "RELEASE", a)
        .otherwise(F.lit(0).cast("bigint"))
    )


def reserved_delta(event_type: Column, q: Column) -> Column:
    a = F.abs(q)
    return (
        F.when(event_type == "RESERVATION", a)
        .when(event_type.isin("RELEASE", "FULFILLMENT"), -a)
        .otherwise(F.lit(0).cast("bigint"))
    )


def in_transit_delta(event_type: Column, q: Column) -> Column:
    return F.when(event_type == "TRANSFER_IN", -q).otherwise(F.lit(0).cast("bigint"))


def record_key_of(sku: Column, location_id: Column) -> Column:
    """``sku:locationId`` exactly as given; null when either part is null."""
    return F.concat(sku, F.lit(":"), location_id)


def iso_utc_micros(ts: Column) -> Column:
    """ISO-8601 UTC text with six fractional digits and 'Z', whatever the session time zone."""
    # date_format only knows the session's zone, where an hour may be missing; to_csv takes a zone.
    form = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}
    return F.when(ts.isNotNull(), F.to_csv(F.struct(ts.alias("ts")), form))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
