"""Fixed schemas of the event log, decoded events, stock records and feeds.

Nothing in the library infers a schema: every reader and decoder uses the
``StructType``s below, so a batch run and a streaming run see identical columns.
"""

from pyspark.sql import types as T

# The nine inventory event types, exactly as they appear on the wire.
EVENT_TYPES = (
    "RECEIPT",
    "TRANSFER_IN",
    "TRANSFER_OUT",
    "ADJUSTMENT",
    "SALE",
    "RETURN",
    "RESERVATION",
    "RELEASE",
    "FULFILLMENT",
)

# Reject reasons in order of precedence: the first that applies wins.
REJECT_REASONS = (
    "null_event",
    "malformed_json",
    "unknown_event_type",
    "missing_event_id",
    "missing_sku",
    "missing_location_id",
    "missing_event_type",
)

# Largest |quantityDelta| the fold applies; larger ones are reported and skipped.
MAX_ABS_QUANTITY = 10**12

QUANTITY_OUT_OF_RANGE = "quantity_out_of_range"

# Envelope of one keyed log record (event log and stock-level topic alike).
ENVELOPE = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

ENVELOPE_COLUMNS = ["log_partition", "log_offset", "record_key", "record_ts", "value"]

# Payload fields of an event: JSON name -> column name.
EVENT_FIELDS = (
    ("eventId", "event_id"),
    ("eventType", "event_type"),
    ("sku", "sku"),
    ("locationId", "location_id"),
    ("quantityDelta", "quantity_delta"),
    ("sourceSystem", "source_system"),
    ("timestamp", "event_ts"),
    ("correlationId", "correlation_id"),
    ("userId", "user_id"),
    ("reason", "reason"),
)

PAYLOAD_COLUMNS = [column for _, column in EVENT_FIELDS]

EVENT_COLUMNS = ["log_partition", "log_offset", "record_key", "record_ts"] + PAYLOAD_COLUMNS

# Stock record fields: JSON name -> column name.
STOCK_FIELDS = (
    ("sku", "sku"),
    ("locationId", "location_id"),
    ("onHand", "on_hand"),
    ("reserved", "reserved"),
    ("inTransit", "in_transit"),
    ("lastUpdated", "last_updated"),
    ("version", "version"),
    ("availableToSell", "available_to_sell"),
    ("totalQuantity", "total_quantity"),
)

STOCK_COLUMNS = [
    "record_key",
    "sku",
    "location_id",
    "on_hand",
    "reserved",
    "in_transit",
    "last_updated",
    "version",
    "last_offset",
    "available_to_sell",
    "total_quantity",
]

STOCK = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("on_hand", T.LongType()),
        T.StructField("reserved", T.LongType()),
        T.StructField("in_transit", T.LongType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("version", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("available_to_sell", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
    ]
)

# Canonical event row produced from the raw channel feeds.
CANONICAL_COLUMNS = [
    "log_offset",
    "record_ts",
    "event_id",
    "event_type",
    "sku",
    "location_id",
    "quantity_delta",
    "source_system",
    "event_ts",
    "correlation_id",
    "user_id",
    "reason",
]

WMS_MOVEMENTS = T.StructType(
    [
        T.StructField("movement_id", T.StringType()),
        T.StructField("movement", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("moved_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

POS_TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("is_return", T.BooleanType()),
        T.StructField("item", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("rung_at", T.TimestampType()),
        T.StructField("cashier", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ECOM_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("epoch_micros", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CONSUMER_OFFSETS = T.StructType(
    [
        T.StructField("consumer_group", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Least units that should be available to sell of any SKU at a location.
REORDER_POINTS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("min_available", T.LongType()),
    ]
)

# Rejected log records: the decoded fields, the raw payload and the reason.
DEAD_LETTERS = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("quantity_delta", T.LongType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

STOCK_SNAPSHOT = T.StructType([f for f in STOCK.fields])
