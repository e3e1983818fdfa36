"""Streaming jobs over the event log and the raw channel feeds.

Row-level steps (decoding, validation, deltas, normalisation) are the same
column expressions as in batch. The stock fold keeps the state of a group of keys in
``applyInPandasWithState`` (window functions are not available on streams);
its output is appended to a Parquet file sink, whose checkpointed metadata
log makes each micro-batch's files visible exactly once even when a batch is
re-run after a failure. Aggregating streams publish per-batch snapshots
through ``foreachBatch`` into folders named by batch id, skipping a batch
whose folder is already complete, so a replayed batch adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpile import schemas, sinks
from stockpile.functions import expressions as X
from stockpile.operators import channels as C
from stockpile.operators import decode as D
from stockpile.operators import topic as TP
from stockpile.operators.encode import encode_stock_records
from stockpile.operators.fold import with_derived
from stockpile.plans import monitoring as M
from stockpile.plans.table_jobs import apply_micro_batch
from stockpile.published import PublishedTables
from stockpile.session import checkpointed
from stockpile.sources import tables
from stockpile.sources.event_log import to_topic_columns
from stockpile.streaming import fold_state, positions

cloudpickle.register_pickle_by_value(fold_state)
cloudpickle.register_pickle_by_value(positions)

TOPIC_STOCK = "topic_stock"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log (or any envelope-shaped log) as a stream of files, fixed schema."""
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    return tables.read_log_records(spark, path, streaming=True, **options)


def drop_landed_copies(rows: DataFrame, keys=("log_partition", "log_offset")) -> DataFrame:
    """Pass the first row of each key on, whenever it or its copies land.

    There is no watermark: one would drop late records, not only old state. The
    state is one small entry per key, so filter before; ``first_of_positions`` keeps less.
    """
    return rows.dropDuplicates([*keys])


def first_of_positions(rows: DataFrame) -> DataFrame:
    """Pass each log position on once, remembering ranges of offsets instead of single ones.

    The state grows with the gaps in the log, not with its length. The rows go through Python, so select the few
    columns that are needed first; their integers must not be null.
    """
    rows.sparkSession.conf.set(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    blocks = rows.withColumn("block", F.floor(F.col("log_offset") / positions.BLOCK))
    return blocks.groupBy("log_partition", "block").transformWithStateInPandas(
        statefulProcessor=positions.FirstOfPosition(), outputStructType=rows.schema, outputMode="Append", timeMode="None"
    )


def stock_updates(records: DataFrame, emit: str = "all", dedup: bool = False, seed: DataFrame | None = None) -> DataFrame:
    """Stock updates per key from a stream of log records.

    Output rows have ``kind`` = ``update`` (a stock record after an applied
    event, or after the last applied event of the micro-batch when ``emit`` is
    ``last``), ``stale`` (a record at or below the key's last applied
    position, reported and not applied) or ``duplicate`` (with ``dedup``, an
    event id that the key has had before, however long ago, even if that event was
    skipped for its quantity). ``seed`` is a stock snapshot to
    start keys from, given to the stateful operator as its initial state.
    """
    valid = D.valid_events(D.validate_events(D.decode_events(records))).where(F.col("record_key").isNotNull())
    applies = X.abs_quantity_in_range(F.col("quantity_delta"))
    if dedup:  # events that are skipped still use up their ids
        valid = valid.withColumn("applies", applies).withColumn("quantity_delta", F.when(applies, F.col("quantity_delta")).otherwise(0))
    else:
        valid = valid.where(applies).withColumn("applies", F.lit(True))
    key_group = F.pmod(F.xxhash64("record_key"), F.lit(fold_state.KEY_GROUPS)).alias("key_group")
    # 16 bytes stand for a key and an event id.
    seen_as = [F.unhex(F.md5(F.concat(F.md5("record_key"), "event_id"))).alias("event_id")] if dedup else []
    events = D.event_deltas(valid).select(
        key_group,
        "record_key",
        "log_partition",
        "log_offset",
        *seen_as,
        "sku",
        "location_id",
        "d_on_hand",
        "d_reserved",
        "d_in_transit",
        "applies",
        F.unix_micros("event_ts").alias("event_micros"),
        F.unix_micros("record_ts").alias("record_micros"),
    )
    if seed is None and not dedup:
        out = events.groupBy("key_group").applyInPandasWithState(
            fold_state.make_group_fold(emit=emit),
            fold_state.OUTPUT_SCHEMA,
            fold_state.STATE_STRUCT,
            "append",
            "NoTimeout",
        )
    else:
        # This operator keeps its state in RocksDB. A snapshot becomes its initial state, read once when the query starts.
        records.sparkSession.conf.set(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        initial = None if seed is None else seed.select(
            key_group,
            "record_key",
            "on_hand",
            "reserved",
            "in_transit",
            "version",
            "last_offset",
            "sku",
            "location_id",
            F.unix_micros("last_updated").alias("last_updated_micros"),
        ).groupBy("key_group")
        out = events.groupBy("key_group").transformWithStateInPandas(
            statefulProcessor=fold_state.StockProcessor(emit=emit, dedup=dedup),
            outputStructType=fold_state.OUTPUT_SCHEMA,
            outputMode="Append",
            timeMode="None",
            initialState=initial,
        )
    out = out.withColumn("last_updated", F.timestamp_micros("last_updated_micros")).drop("last_updated_micros")
    return with_derived(out)


def low_stock_alerts(updates: DataFrame, points: DataFrame) -> DataFrame:
    """Updates that take a key's stock below its location's reorder point; none while it stays low.

    ``updates`` must be all of ``stock_updates``, so a fall and a recovery within one micro-batch still alert.
    """
    points = F.broadcast(points.where("min_available is not null").select("location_id", "min_available"))  # one row per location
    before = F.greatest(F.lit(0), "previous_on_hand")
    falls = (F.col("version") > 1) & (F.col("available_to_sell") < F.col("min_available")) & (before >= F.col("min_available"))
    return updates.where("kind = 'update'").join(points, "location_id").where(falls).select(
        "record_key", "version", "sku", "location_id", "available_to_sell", "min_available", "last_updated"
    )


def dead_letter_stream(records: DataFrame) -> DataFrame:
    """Rejected records, each once, with raw payload and reason. Only their positions are remembered."""
    return drop_landed_copies(D.dead_letters(D.validate_events(D.decode_events(records, keep_value=True), keep_value=True)))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with an exactly-once metadata log."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def _batch_id(folder: str) -> int:
    """The micro-batch of a folder named ``batch=<id>-<attempt>``."""
    return int(folder.rsplit("=", 1)[1].split("-")[0])


def latest_complete_batch(spark: SparkSession, root: str, before: int) -> str | None:
    """Folder of the newest complete batch snapshot with id below ``before``."""
    fs_root = root.rstrip("/")
    if not sinks.exists(spark, fs_root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(fs_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((st.getPath().getName() for st in fs.listStatus(path) if st.getPath().getName().startswith("batch=")), reverse=True)
    for name in names:
        if _batch_id(name) < before and sinks.exists(spark, f"{fs_root}/{name}/_SUCCESS"):
            return f"{fs_root}/{name}"
    return None


def start_table_versions(records: DataFrame, advance, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table current as micro-batches arrive.

    ``advance(batch, previous)`` gives the table after a micro-batch from the one
    before it (``None`` at first). Each version is written to a new folder
    ``<root>/batch=<id>-<attempt>``, and readers take the newest complete one. A
    replayed batch is skipped if a complete folder of it exists; what a failed
    attempt left is never read.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = latest_complete_batch(spark, root, batch_id + 1)
        if newest is not None and _batch_id(newest) == batch_id:
            return
        previous = None if newest is None else spark.read.parquet(newest)
        advance(batch, previous).write.parquet(f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return _start_batches(records, merge, checkpoint, available_now)


def _start_batches(records: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand every micro-batch and its number to ``apply``."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_running_totals(
    records: DataFrame, summarise, keys: list[str], finish, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep additive totals per ``keys`` current as micro-batches arrive.

    Log records are validated and landed copies removed across the whole stream, then each micro-batch is
    reduced with ``summarise`` and added to the totals before it; ``finish``
    derives ratios and flags from the sums. No row is dropped for arriving late.
    """
    outcomes = D.validate_events(D.decode_events(records)).select(
        "log_partition", "log_offset", "record_ts", "event_type", "source_system", "reject_reason"
    )

    def add(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
        current = summarise(batch)
        sums = [c for c in current.columns if c not in keys]
        if previous is not None:
            current = current.unionByName(previous.select(*keys, *sums))
        return finish(current.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]))

    return start_table_versions(first_of_positions(outcomes), add, root, checkpoint, available_now)


def start_stock_table(records: DataFrame, tables: PublishedTables, stream: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the published stock table and dead letters current as log records arrive.

    Each micro-batch is folded by the batch plan, so a key may hold any share of it.
    Rows are applied once even if a micro-batch is repeated.
    """
    return _start_batches(records, lambda batch, number: apply_micro_batch(tables, batch, number, stream), checkpoint, available_now)


def start_current_stock(topic: DataFrame, tables: PublishedTables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep current stock per key from the stock-level topic, whatever order its records arrive in.

    Read it with ``topic_stock``. A micro-batch rewrites only the buckets of its keys; a repeated one changes
    nothing, since the newest record of a key stays the newest. A deleted key leaves a marker with its
    position, so an older record that arrives afterwards does not bring it back.
    """

    def newest(batch: DataFrame, number: int) -> None:
        states = checkpointed(TP.newest_states(TP.key_states(batch)))
        if states.isEmpty():
            return
        base = tables.current()
        merged = tables.merge(base, TOPIC_STOCK, TP.KEY_STATES, states, lambda known: TP.newest_states(known.unionByName(states)))
        tables.publish(base, {TOPIC_STOCK: merged})

    return _start_batches(topic, newest, checkpoint, available_now)


def topic_stock(tables: PublishedTables) -> DataFrame:
    """One row per key that the table kept by ``start_current_stock`` holds now."""
    return TP.stock_of_states(tables.read(TOPIC_STOCK, TP.KEY_STATES))


def stock_topic_records(updates: DataFrame, topic: str) -> DataFrame:
    """Stock updates as a Kafka sink takes them: ``topic``, binary ``key`` and JSON ``value``, never null."""
    records = encode_stock_records(updates.where(F.col("kind") == "update"))
    return to_topic_columns(records).withColumn("topic", F.lit(topic))


def dead_letter_topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Rejected records as a Kafka sink takes them, key and value unchanged."""
    return to_topic_columns(dead_letter_stream(records)).withColumn("topic", F.lit(topic))


def event_count_totals(batch: DataFrame) -> DataFrame:
    """Valid events per type in one micro-batch."""
    return M.count_events_by_type(batch.where("reject_reason is null"))


def error_rate_totals(batch: DataFrame) -> DataFrame:
    """Records and rejects per arrival hour and source system in one micro-batch."""
    return M.error_rates(batch).select("window_start", "source_system", "records", "rejected")


def finish_error_rates(totals: DataFrame, threshold: float = M.ERROR_RATE_THRESHOLD) -> DataFrame:
    """Error rate and alert flag from summed records and rejects."""
    return totals.withColumn("error_rate", F.col("rejected") / F.col("records")).withColumn(
        "flagged", F.col("error_rate") > threshold
    )


def latest_totals(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a table that a stream keeps."""
    folder = latest_complete_batch(spark, root, 2**62)
    if folder is None:
        raise FileNotFoundError(f"no complete batch below {root}")
    return spark.read.parquet(folder)


def log_positions(records: DataFrame) -> DataFrame:
    """Positions and arrival times of log records (for lag), copies removed."""
    return first_of_positions(records.select("log_partition", "log_offset", "record_ts"))


def channel_stream(spark: SparkSession, wms_path: str, pos_path: str, ecom_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three raw feeds merged into the canonical log as they arrive."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}

    def one(reader, path):
        feed = reader(spark, path, streaming=True, **options)
        return drop_landed_copies(feed, ["seq"])

    return C.merge_channels(
        C.normalize_warehouse_feed(one(tables.read_wms_movements, wms_path), distinct=False),
        C.normalize_store_feed(one(tables.read_pos_tickets, pos_path), distinct=False),
        C.normalize_ecommerce_feed(one(tables.read_ecom_messages, ecom_path), distinct=False),
    )


def current_stock(updates: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Latest published update per key (plus seed keys that received no event)."""
    upd = updates.where(F.col("kind") == "update")
    latest = upd.groupBy("record_key").agg(
        F.max_by(F.struct(*[c for c in schemas.STOCK_COLUMNS if c != "record_key"]), "version").alias("r")
    ).select("record_key", "r.*")
    if seed is None:
        return latest
    untouched = seed.join(latest.select("record_key"), "record_key", "left_anti").select(*schemas.STOCK_COLUMNS)
    return latest.select(*schemas.STOCK_COLUMNS).unionByName(untouched)


def live_stock(spark: SparkSession, checkpoint: str, keys: list[str] | None = None) -> DataFrame:
    """Current stock straight from a running (or stopped) stock stream's state store.

    Reads the state of the fold through Spark's state data source at
    the latest committed batch, so keys can be looked up without a published
    table. ``keys`` narrows it to the requested keys.
    """
    groups = spark.read.format("statestore").load(checkpoint).select("value.groupState.*")
    stock = groups.select(F.inline(F.arrays_zip(*groups.columns))).withColumn("last_updated", F.timestamp_micros("last_updated_micros"))
    if keys is not None:
        stock = stock.where(F.col("record_key").isin(*dict.fromkeys(keys)))
    return with_derived(stock).select(*schemas.STOCK_COLUMNS)
