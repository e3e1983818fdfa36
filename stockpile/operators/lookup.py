"""Queries on current stock, as a queryable key-value store would answer them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile.functions.sizing import MAX_BROADCAST_ROWS


def lookup_by_keys(stock: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the requested keys that exist; compared exactly; a repeated key gives one row.

    The key list comes from the caller, so its size is known before the join:
    it is broadcast up to ``MAX_BROADCAST_ROWS`` keys and shuffled beyond that.
    """
    spark = stock.sparkSession
    wanted = spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], T.StructType([T.StructField("record_key", T.StringType())]))
    if len(keys) <= MAX_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return stock.join(wanted, "record_key", "left_semi")


def key_filter(keys: list[str]) -> F.Column:
    """Predicate on ``record_key`` for a requested key list (pushed to the Parquet scan)."""
    return F.col("record_key").isin(*dict.fromkeys(keys))


def range_filter(lo: str, hi: str) -> F.Column:
    """Predicate ``lo <= record_key < hi`` (pushed to the Parquet scan)."""
    return (F.col("record_key") >= lo) & (F.col("record_key") < hi)


def lookup_by_range(stock: DataFrame, lo: str, hi: str) -> DataFrame:
    """Keys with ``lo <= record_key < hi`` in code-point order, sorted by key."""
    return stock.where(range_filter(lo, hi)).orderBy("record_key")


def lookup_by_sku(stock: DataFrame, sku: str) -> DataFrame:
    """Every key whose ``sku`` column equals ``sku`` exactly (the key is never split)."""
    return stock.where(F.col("sku") == sku)
