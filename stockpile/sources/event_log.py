"""The keyed inventory event log as a batch or streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.sources.tables import distinct_records, read_log_records


def read_event_log(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """One row per log record (distinct ``log_partition``, ``log_offset``).

    The envelope schema is fixed; keys and payloads pass through untouched,
    null and non-JSON text included. The streaming form reads the same files
    with the same schema; it remembers every position it has passed on, so a
    copy is dropped and a late record kept however long after its peers it lands.
    """
    records = read_log_records(spark, path, streaming=streaming, **options)
    if not streaming:
        return distinct_records(records)
    return records.dropDuplicates(["log_partition", "log_offset"]).select(*schemas.ENVELOPE_COLUMNS)


def records_in_offset_range(records: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Records with ``lo <= log_offset < hi`` (either bound optional)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("log_offset") >= lo)
    if hi is not None:
        cond = cond & (F.col("log_offset") < hi)
    return records.where(cond)


def from_topic_columns(records: DataFrame) -> DataFrame:
    """The log's columns from a Kafka source's ``key, value, partition, offset, timestamp``; other columns are left out."""
    return records.select(
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("timestamp").cast("timestamp").alias("record_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, options: dict[str, str], streaming: bool = False, source: str = "kafka") -> DataFrame:
    """The log straight from a topic, given a Kafka source's connection options.

    ``source`` may name any other Spark source that yields the same columns.
    """
    reader = spark.readStream if streaming else spark.read
    return from_topic_columns(reader.format(source).options(**options).load())


def log_records(spark: SparkSession, log: str | dict[str, str], streaming: bool = False) -> DataFrame:
    """Log records, copies included, from a table's path or a topic's connection options.

    The option ``source`` chooses another source than Kafka.
    """
    if isinstance(log, str):
        return read_log_records(spark, log, streaming=streaming)
    options = dict(log)
    return read_topic(spark, options, streaming, options.pop("source", "kafka"))


def to_topic_columns(records: DataFrame) -> DataFrame:
    """Binary ``key`` and ``value``, as a Kafka sink takes them, from ``record_key`` and ``value``."""
    return records.select(F.col("record_key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
