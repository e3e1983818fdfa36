"""Writing job outputs without deleting anything.

Batch jobs write each run into a new folder ``<root>/run=<id>`` (ids increase
with time) and readers take the newest complete run, the one with the highest
id that holds a ``_SUCCESS`` marker. A rerun therefore replaces a job's output
as readers see it, while nothing that the job did not create in the same run
is ever removed. Tables that several jobs and readers share are kept by
``stockpile.published`` instead. Paths may be on any Hadoop file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run="


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its form."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def new_run_id() -> str:
    """Sortable run id: UTC milliseconds, then a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def run_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{RUN_PREFIX}{run_id}"


def latest_run_dir(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """Newest complete run folder below ``root`` (optionally of one table inside it)."""
    fs, hpath = file_system(spark, root)
    if not fs.exists(hpath):
        return None
    runs = sorted(
        (s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith(RUN_PREFIX)),
        reverse=True,
    )
    for name in runs:
        candidate = f"{root.rstrip('/')}/{name}" + (f"/{table}" if table else "")
        if exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to a path the caller has just created for it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
