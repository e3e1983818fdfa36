"""Removing people's user ids from raw payloads without touching anything else in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.functions.sizing import broadcast_if_small
from stockpile.session import checkpointed

# A field userId up to its text, and the text as it is written, escapes included.
_FIELD = r'"userId"\s*+:\s*+'
_TEXT = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_POSITION = ["log_partition", "log_offset"]


def _unescaped(written: Column) -> Column:
    """What the inside of a JSON string stands for."""
    return F.from_json(F.concat(F.lit('{"id":"'), written, F.lit('"}')), "id string")["id"]


def _without(value: Column, written: Column) -> Column:
    """The payload with null for every userId that is written like this."""
    literal = F.concat(F.lit(r'"\Q'), F.replace(written, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r'\E"'))
    return F.regexp_replace(value, F.concat(F.lit(f"({_FIELD})"), literal), F.lit("$1null"))


def erase_user_ids(records: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``records`` whose payloads have null in place of each userId listed in ``user_ids(user_id)``.

    Ids compare exactly. Every other character of ``value`` stays, also in
    payloads that are not complete JSON. A decoded column ``user_id``, if there is one,
    is cleared where it holds a listed id. Only ids are compared and shuffled; the
    payloads stay where they are unless a million of them have to change.
    """
    ids = user_ids.select("user_id").where("user_id is not null").distinct()
    written = F.explode(F.array_distinct(F.regexp_extract_all("value", F.lit(_FIELD + _TEXT), F.lit(1)))).alias("written")
    found = records.select(*_POSITION, written).withColumn("user_id", _unescaped(F.col("written"))).join(ids, "user_id", "left_semi")
    # Saved, since the log is searched for it, and ``user_ids`` may come from the log as well; it is read twice.
    changes = checkpointed(found.groupBy(*_POSITION).agg(F.collect_set("written").alias("erased")))
    cleaned = F.aggregate("erased", F.col("value"), _without)
    result = records.join(broadcast_if_small(changes), _POSITION, "left").withColumn("value", F.coalesce(cleaned, "value"))
    if "user_id" in records.columns:
        result = result.withColumn("user_id", F.when(F.col("erased").isNull(), F.col("user_id")))
    return result.select(*records.columns)
