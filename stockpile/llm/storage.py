"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockpile.session import checkpoint_root, new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the table read back.

    Later jobs read these files instead of repeating the work, and a lost
    executor loses none of them.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_by(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Write ``df`` once to the shared folder, dealt and sorted by ``key``.

    Joins by ``key`` then shuffle only their other side, however often ``df`` is joined.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Joins only take over a partitioning that has at least the session's number of partitions.
    partitions = max(partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan doesn't tell how its result is partitioned
    try:
        return df.repartition(partitions, key).sortWithinPartitions(key).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
