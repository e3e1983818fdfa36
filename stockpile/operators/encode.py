"""Wire-format export of events and stock records.

``to_json`` runs in the JVM; ``ignoreNullFields=false`` writes every field,
nulls included, and times are written as ISO-8601 UTC with six fractional
digits so that decoding gives back exactly the microseconds Spark holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.functions import expressions as X


def encode_stock_records(stock: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed JSON stock records, derived fields included, nulls written as null.

    ``keep`` names input columns to carry next to ``record_key`` and ``value``.
    """
    payload = F.struct(
        F.col("sku").alias("sku"),
        F.col("location_id").alias("locationId"),
        F.col("on_hand").alias("onHand"),
        F.col("reserved").alias("reserved"),
        F.col("in_transit").alias("inTransit"),
        X.iso_utc_micros(F.col("last_updated")).alias("lastUpdated"),
        F.col("version").alias("version"),
        F.col("available_to_sell").alias("availableToSell"),
        F.col("total_quantity").alias("totalQuantity"),
    )
    return stock.select("record_key", *keep, F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def encode_events(valid: DataFrame) -> DataFrame:
    """Valid events as keyed wire records with all ten camelCase fields."""
    payload = F.struct(
        *[
            (X.iso_utc_micros(F.col(col)) if col == "event_ts" else F.col(col)).alias(name)
            for name, col in schemas.EVENT_FIELDS
        ]
    )
    return valid.select(
        "log_partition", "log_offset", "record_key", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value")
    )
