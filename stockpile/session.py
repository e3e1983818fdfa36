"""Session settings and the shared work folder.

Jobs that need to cut lineage or keep streaming checkpoints write below the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; only a local-mode session without it gets a fresh temporary
folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast of measured-small sides).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stockpile", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a fresh temporary folder is created and registered; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="stockpile-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Writing a checkpoint runs its own job over the input; persisting around it
    lets that job read the rows just computed instead of computing them again.
    The result keeps the input's partitioning, so later operators on the same
    keys need no new exchange.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
