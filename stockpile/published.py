"""Tables that many readers follow while jobs replace them.

A root folder holds numbered versions, each a small JSON file that names the
folders every table consists of, and facts such as how far a log has been
processed. A job writes its data into new folders and then publishes one new
version, so readers see all of its changes at once or none. Publishing fails if
another job was faster; the data of failed or repeated runs is never referred
to. Nothing is deleted: folders that no wanted version names are the owner's to
remove.

Versions rely on a rename that does not replace an existing file, as HDFS and local disks have it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpile.sinks import file_system

# Folders of a table that is changed key by key. Tables written with another number cannot be continued.
BUCKETS = 32


class PublishedMeanwhile(RuntimeError):
    """Another job has published a version since this one read the tables."""


@dataclass(frozen=True)
class Version:
    """What readers see: the folders of each table, and facts about them."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    facts: dict[str, int | str | dict[str, int]] = field(default_factory=dict)


class PublishedTables:
    """The tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:012d}.json"

    def current(self) -> Version:
        """The newest version, or an empty one if nothing has been published."""
        fs, folder = file_system(self.spark, f"{self.root}/_versions")
        if not fs.exists(folder):
            return Version()
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
        if not numbers:
            return Version()
        _, path = file_system(self.spark, self._version_file(max(numbers)))
        stream = fs.open(path)
        try:
            content = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(max(numbers), **json.loads(content))

    def new_folder(self, table: str) -> str:
        """A path for new data of a table, which nobody else uses."""
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows into a new folder, for a later ``publish`` to name."""
        folder = self.new_folder(table)
        rows.write.parquet(folder)
        return folder

    def publish(self, base: Version, folders: dict[str, list[str]], **facts: int | str | dict[str, int]) -> Version:
        """Replace the folders of the given tables, and the given facts, in the version after ``base``.

        Folders may lie anywhere, so tables that another job has landed can be published as they are.
        """
        version = Version(base.number + 1, {**base.folders, **folders}, {**base.facts, **facts})
        jvm = self.spark.sparkContext._jvm
        fs, draft = file_system(self.spark, f"{self.root}/_versions/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps({"folders": version.folders, "facts": version.facts}), "utf-8"))
        stream.close()
        _, final = file_system(self.spark, self._version_file(version.number))
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        no_options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(draft, final, no_options)
        except Py4JJavaError as error:
            if fs.exists(final):
                fs.delete(draft, False)
                raise PublishedMeanwhile(f"version {version.number} of {self.root} exists") from error
            raise
        return version

    def merge(self, base: Version, table: str, schema: StructType, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list[str]:
        """The folders of a table with one row per ``record_key`` after ``changes`` to some keys, for ``publish`` to name.

        Such a table lies in ``BUCKETS`` folders by the hash of the key. ``combine`` turns the rows of the folders that
        hold changed keys into their new rows; the other folders stay as they are. ``changes`` is read twice.
        Rows are sorted by ``sku`` and have Bloom filters on it, so a lookup by SKU skips most of the files.
        """
        bucket = F.pmod(F.xxhash64("record_key"), F.lit(BUCKETS)).alias("bucket")
        touched = {row.bucket for row in changes.select(bucket).distinct().collect()}
        known = {int(folder.rpartition("=")[2]): folder for folder in base.folders.get(table, [])}
        old = [folder for number, folder in known.items() if number in touched]
        rows = self.spark.read.schema(schema).parquet(*old) if old else self.spark.createDataFrame([], schema)
        folder = self.new_folder(table)
        placed = combine(rows).withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "sku")
        placed.write.option("parquet.bloom.filter.enabled#sku", "true").partitionBy("bucket").parquet(folder)
        fs, path = file_system(self.spark, folder)
        written = [status.getPath().getName() for status in fs.listStatus(path)]
        known |= {int(name.rpartition("=")[2]): f"{folder}/{name}" for name in written if name.startswith("bucket=")}
        return [known[number] for number in sorted(known)]

    def read(self, table: str, schema: StructType, version: Version | None = None) -> DataFrame:
        """A table as the given version, or the newest one, names it; empty if it has never been published."""
        folders = (version or self.current()).folders.get(table)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
