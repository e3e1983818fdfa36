"""Readers for the landed tables, with explicit schemas.

Every reader takes a path (a Parquet file or folder) and returns a DataFrame;
``streaming=True`` gives the same columns from ``readStream`` so that batch and
streaming jobs share one definition of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema, streaming: bool = False, **options) -> DataFrame:
    """Read Parquet with a fixed schema, as a batch or a streaming DataFrame."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(path)


def read_log_records(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Raw keyed log records (envelope columns), copies included."""
    return read_parquet(spark, path, schemas.ENVELOPE, streaming, **options).select(*schemas.ENVELOPE_COLUMNS)


def read_stock_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A saved stock table in the stock-record layout."""
    return read_parquet(spark, path, schemas.STOCK_SNAPSHOT).select(*schemas.STOCK_COLUMNS)


def read_consumer_offsets(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Commit history of the log's consumer groups."""
    return read_parquet(spark, path, schemas.CONSUMER_OFFSETS, streaming, **options)


def read_wms_movements(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """The raw warehouse feed."""
    return read_parquet(spark, path, schemas.WMS_MOVEMENTS, streaming, **options)


def read_pos_tickets(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """The raw store feed."""
    return read_parquet(spark, path, schemas.POS_TICKETS, streaming, **options)


def read_ecom_messages(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """The raw online-shop feed."""
    return read_parquet(spark, path, schemas.ECOM_MESSAGES, streaming, **options)


def read_reorder_points(spark: SparkSession, path: str) -> DataFrame:
    """Least stock available to sell that planners want at each location."""
    return read_parquet(spark, path, schemas.REORDER_POINTS)


def distinct_records(records: DataFrame, keys=("log_partition", "log_offset")) -> DataFrame:
    """One row per log position: rows repeating ``keys`` are copies of one record.

    Copies are whole-row duplicates, so any copy may stand for the record. The
    partial aggregate removes copies that land in the same input split before
    the shuffle.
    """
    return records.dropDuplicates(list(keys))


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has cores.

    Decoding JSON is the CPU-heavy step of the job. A large landed log has
    many files and row groups, so its scan already has plenty of splits and is
    returned unchanged; a small table stored as one row group would otherwise
    be decoded by a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
