"""Every batch query over a folder of landed tables, as ``f(spark, base_dir)``.

``base_dir`` holds one ``<table>.parquet`` per table (``event_log``,
``stock_topic``, ``stock_snapshot``, ``wms_movements``, ``pos_tickets``,
``ecom_messages``, ``consumer_offsets``, ``reorder_points``). Each function returns a lazy
DataFrame; jobs that write (the batch sync, dead letters, publishing,
snapshots, retention, channel merge) write below the session's checkpoint
folder and return what they wrote, read back.

Run-time parameters (a retention time, lookup keys, a point in time) are
keyword arguments with the defaults used by the checks in ``tests/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile import schemas
from stockpile.operators import channels as C
from stockpile.operators import decode as D
from stockpile.operators import encode as E
from stockpile.operators import fold
from stockpile.operators import lookup as L
from stockpile.operators import topic as TP
from stockpile.operators.dedup import duplicate_event_report as _duplicate_report
from stockpile.plans import jobs
from stockpile.plans import monitoring as M
from stockpile.plans import planning as P
from stockpile.plans import reports as R
from stockpile.plans import table_jobs
from stockpile.plans.inventory import Inventory
from stockpile.published import PublishedTables
from stockpile.session import checkpointed, new_work_dir
from stockpile.sources import tables
from stockpile.sources.event_log import log_records

RETENTION_AS_OF = "2026-03-04T00:00:00Z"
HOUSEKEEPING_AS_OF = "2026-03-06T00:00:00Z"
AS_OF_TIME = "2026-02-17T00:00:00Z"
PLANNING_AS_OF = "2026-03-04T00:00:00Z"
FORECAST_AS_OF = "2026-02-25T00:00:00Z"
LOOKUP_SKU = "SKU-42"
HOT_KEY = "SKU-42:ONLINE"
ABSENT_KEY = "SKU-0:nowhere"
RANGE_LO, RANGE_HI = "SKU-1000", "SKU-2"


def _inv(spark: SparkSession, base_dir: str) -> Inventory:
    return Inventory(spark, base_dir)


def _published(spark: SparkSession, base_dir: str, *names: str) -> PublishedTables:
    """Landed tables, as they lie, under a new root where jobs can replace them for readers."""
    published = PublishedTables(spark, new_work_dir(spark, "tables"))
    published.publish(published.current(), {name: [tables.table_path(base_dir, name)] for name in names})
    return published


# Reading, decoding, validating ------------------------------------------------
def read_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event log, one row per record (landed copies removed), envelope columns unchanged."""
    return _inv(spark, base_dir).records().select(
        "log_partition", "log_offset", "record_key", "record_ts", "value"
    )


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's payload decoded into the ten typed event fields, with its decoding error."""
    return _inv(spark, base_dir).decoded().select(*D.DECODED_COLUMNS)


def assign_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of every decodable record: payload time, else arrival time; also epoch milliseconds."""
    inv = _inv(spark, base_dir)
    decodable = D.decode_events(tables.spread_input(inv.raw_records())).where(F.col("decode_error").isNull())
    return D.assign_event_time(tables.distinct_records(decodable)).select(
        "log_partition", "log_offset", "record_key", "event_id", "event_ts", "record_ts", "event_time", "event_millis"
    )


def validate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with its first failing check as ``reject_reason`` (null when valid)."""
    return _inv(spark, base_dir).validated()


def valid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid records, event time filled in; the input of every stock job."""
    return _inv(spark, base_dir).valid()


def event_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed changes of on-hand, reserved and in-transit stock of each applicable event."""
    events = D.event_deltas(D.applicable_events(_inv(spark, base_dir).valid()))
    return events.select(
        "log_partition", "log_offset", "record_key", "event_type", "quantity_delta", "d_on_hand", "d_reserved", "d_in_transit"
    )


def skip_failed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid keyed events whose quantity is out of range: reported, never applied."""
    return D.skip_failed_events(_inv(spark, base_dir).valid())


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of each event id per key, for idempotent stock."""
    return _inv(spark, base_dir).deduped().select(*schemas.EVENT_COLUMNS)


def derive_record_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The producer key ``sku:locationId`` of each valid event and whether it equals the record key."""
    return D.derive_record_key(_inv(spark, base_dir).valid())


def key_payload_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events folded under a key their payload disagrees with."""
    return R.key_payload_mismatch(_inv(spark, base_dir).valid())


def encode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events exported as keyed JSON wire records."""
    return E.encode_events(_inv(spark, base_dir).valid())


def dead_letter_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records appended to a dead-letter folder with raw payload and reason, read back."""
    published = _published(spark, base_dir, "event_log")
    table_jobs.route_dead_letters(published, published.read("event_log", schemas.ENVELOPE))
    return table_jobs.dead_letters(published)


def retention_event_log(spark: SparkSession, base_dir: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    """The event log as its readers find it once only the records within 30 days of ``as_of`` are left."""
    published = _published(spark, base_dir, "event_log")
    table_jobs.retain_event_log(published, as_of)
    return published.read("event_log", schemas.ENVELOPE).select(*schemas.ENVELOPE_COLUMNS)


def retention_dead_letters(spark: SparkSession, base_dir: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    """Dead letters within 7 days of ``as_of``."""
    retained = M.is_retained(as_of, M.DEAD_LETTER_RETENTION_MS)
    return Inventory(spark, base_dir, record_filter=retained).dead_letters()


# The fold -------------------------------------------------------------------------
def stock_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stock per key: the ordered, floored fold of its valid events."""
    return _inv(spark, base_dir).stock_levels()


def stock_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock record after every applied event (versions 1..n per key)."""
    return _inv(spark, base_dir).changelog()


def stock_levels_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stock with redelivered event ids applied once."""
    return _inv(spark, base_dir).stock_levels_deduped()


def stock_sync_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The end-to-end batch job (stock levels, dead letters, skipped events written); its stock table read back."""
    inv = _inv(spark, base_dir)
    run = jobs.stock_sync_batch(spark, inv.path("event_log"), new_work_dir(spark, "stock-sync"))
    return spark.read.schema(schemas.STOCK).parquet(run.stock_levels)


def stock_as_of_time(spark: SparkSession, base_dir: str, t: str = AS_OF_TIME) -> DataFrame:
    """Stock levels over the events that had arrived by ``t`` (arrival order is log order)."""
    arrived = F.col("record_ts") <= F.timestamp_micros(F.lit(M.instant_micros(t)))
    return Inventory(spark, base_dir, record_filter=arrived).stock_levels()


def snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot table as its readers find it after the log records that it had not seen."""
    published = _published(spark, base_dir, "stock_snapshot")
    table_jobs.upsert_snapshot(published, _inv(spark, base_dir).raw_records())
    return published.read("stock_snapshot", schemas.STOCK)


def incremental_stock_sync(spark: SparkSession, base_dir: str, runs: int = 3) -> DataFrame:
    """The stock table after several runs, each of which reads only the log records since the one before."""
    published = PublishedTables(spark, new_work_dir(spark, "stock-table"))
    log = log_records(spark, tables.table_path(base_dir, "event_log"))
    end = log.agg(F.max("log_offset")).first()[0] or 0
    for run in range(1, runs + 1):
        table_jobs.advance_stock(published, log, through=end * run // runs)
    return published.read("stock_levels", schemas.STOCK)


def stock_catch_up(spark: SparkSession, base_dir: str, at_most: int | None = None) -> DataFrame:
    """The stock table after a backlog was applied by ranges of ``at_most`` offsets of each partition, by default a third of the log's."""
    published = PublishedTables(spark, new_work_dir(spark, "stock-table"))
    log = log_records(spark, tables.table_path(base_dir, "event_log"))
    if at_most is None:
        first, last = log.agg(F.min("log_offset"), F.max("log_offset")).first()
        at_most = 1 if first is None else (last - first) // 3 + 1
    table_jobs.catch_up(published, log, at_most)
    return published.read("stock_levels", schemas.STOCK)


def topic_housekeeping(spark: SparkSession, base_dir: str, as_of: str = HOUSEKEEPING_AS_OF) -> DataFrame:
    """What stays of every topic after expired and superseded records are gone for all readers."""
    landed = ("wms_movements", "pos_tickets", "ecom_messages", "event_log", "stock_topic")
    return table_jobs.keep_house(_published(spark, base_dir, *landed), as_of)


def erase_user_ids(spark: SparkSession, base_dir: str, user_ids: DataFrame | None = None) -> DataFrame:
    """The event log without the given people's user ids; by default those who fulfilled orders."""
    published = _published(spark, base_dir, "event_log")
    if user_ids is None:
        user_ids = _inv(spark, base_dir).valid().where("event_type = 'FULFILLMENT'").select("user_id")
    table_jobs.erase_people(published, user_ids)
    return tables.distinct_records(published.read("event_log", schemas.ENVELOPE)).select(*schemas.ENVELOPE_COLUMNS)


def stock_levels_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock update published as a keyed JSON record, written and read back."""
    inv = _inv(spark, base_dir)
    path = jobs.publish_stock_levels(inv.changelog(), new_work_dir(spark, "published"))
    return spark.read.parquet(path).select("record_key", "version", "value")


def coalesce_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last stock update per key and hour of arrival, as a caching publisher emits them."""
    inv = _inv(spark, base_dir)
    return R.coalesce_updates(inv.fold_events(), inv.has_segments)


def apply_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every applied event with its resulting stock and whether it arrived late."""
    return R.apply_late_events(_inv(spark, base_dir).changelog(details=True))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, how many applied events were late and by how much."""
    return R.late_event_report(_inv(spark, base_dir).changelog(details=True))


def clipped_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units the zero floor discarded per key, and how many events it bit."""
    return R.clipped_units(_inv(spark, base_dir).changelog(details=True))


def stockout_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of versions with nothing on hand, and the update that ended each."""
    return R.stockout_intervals(_inv(spark, base_dir).changelog(details=True))


def daily_stock_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day stock of every key for every day from its first arrival on."""
    inv = _inv(spark, base_dir)
    return R.daily_stock_snapshots(inv.fold_events(), inv.has_segments)


def redelivery_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose stock changes when redelivered events are applied once."""
    inv = _inv(spark, base_dir)
    events, deduped = inv.both_stocks_input()
    return R.redelivery_impact(fold.stock_levels(events), fold.stock_levels(fold.fold_input(deduped, inv.segment_plan)))


# Stock reports -----------------------------------------------------------------
def sku_network_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock of each SKU summed over its locations, online availability apart."""
    return R.sku_network_availability(_inv(spark, base_dir).stock_levels())


def location_stock_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock totals and out-of-stock keys per location."""
    return R.location_stock_totals(_inv(spark, base_dir).stock_levels())


def reservation_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys with more stock reserved than on hand."""
    return R.reservation_exposure(_inv(spark, base_dir).stock_levels())


def encode_stock_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stock exported as keyed JSON stock records."""
    return E.encode_stock_records(_inv(spark, base_dir).stock_levels())


def lookup_stock_by_keys(spark: SparkSession, base_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Stock of the requested keys; by default the hot key, the first two keys of the log and one absent key.

    Only the requested keys' records are read and folded: the key list becomes
    an ``IN`` filter on the log scan.
    """
    if keys is None:
        log = tables.read_log_records(spark, tables.table_path(base_dir, "event_log"))
        first_two = [r[0] for r in log.where(F.col("record_key").isNotNull()).select("record_key").distinct().orderBy("record_key").limit(2).collect()]
        keys = [HOT_KEY, *first_two, ABSENT_KEY]
    inv = Inventory(spark, base_dir, record_filter=L.key_filter(keys))
    return L.lookup_by_keys(inv.stock_levels(), keys)


def lookup_stock_by_range(spark: SparkSession, base_dir: str, lo: str = RANGE_LO, hi: str = RANGE_HI) -> DataFrame:
    """Stock of the keys in ``[lo, hi)``, read from the matching log records only."""
    inv = Inventory(spark, base_dir, record_filter=L.range_filter(lo, hi))
    return L.lookup_by_range(inv.stock_levels(), lo, hi)


def lookup_stock_by_sku(spark: SparkSession, base_dir: str, sku: str = LOOKUP_SKU) -> DataFrame:
    """Stock of one SKU everywhere. The SKU comes from each key's first event, so all keys are folded."""
    return L.lookup_by_sku(_inv(spark, base_dir).stock_levels(), sku)


# Event reports ------------------------------------------------------------------
def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids delivered more than once under a key, and whether the payloads agree."""
    inv = _inv(spark, base_dir)
    valid = D.validated_log(inv.raw_records(), keep_value=True, distinct=False).where(F.col("reject_reason").isNull())
    return _duplicate_report(tables.distinct_records(valid))


def daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, returned, reserved and fulfilled per key and event day (ids counted once)."""
    return R.daily_demand(_inv(spark, base_dir).deduped())


def transfer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbound and inbound transfer legs matched by correlation id; units still open."""
    return R.transfer_reconciliation(_inv(spark, base_dir).deduped())


def top_selling_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty keys with the most units sold."""
    return R.top_selling_keys(_inv(spark, base_dir).deduped())


def hourly_event_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events and units moved per event-time hour and type."""
    return R.hourly_event_volume(_inv(spark, base_dir).valid())


def approx_distinct_skus_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct SKUs per location (HyperLogLog++)."""
    return R.approx_distinct_skus_per_location(_inv(spark, base_dir).valid())


def approx_quantity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of |quantity| per event type."""
    return R.approx_quantity_quantiles(_inv(spark, base_dir).valid())


def approx_heavy_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys carrying at least one percent of keyed valid events."""
    return R.heavy_keys(_inv(spark, base_dir).valid())


# Planning --------------------------------------------------------------------------
def stock_velocity(spark: SparkSession, base_dir: str, as_of: str = PLANNING_AS_OF) -> DataFrame:
    """Units sold and fulfilled per key over the 7 and 28 days before ``as_of``."""
    return P.stock_velocity(_inv(spark, base_dir).deduped(), as_of)


def reorder_candidates(spark: SparkSession, base_dir: str, as_of: str = PLANNING_AS_OF) -> DataFrame:
    """Keys with less to sell than their location's reorder point, and their recent sales."""
    inv = _inv(spark, base_dir)
    events, deduped = inv.both_stocks_input()
    points = tables.read_reorder_points(spark, inv.path("reorder_points"))
    return P.reorder_candidates(fold.stock_levels(events), points, P.stock_velocity(deduped, as_of))


def transfer_aging(spark: SparkSession, base_dir: str, as_of: str = PLANNING_AS_OF) -> DataFrame:
    """Open transfers and the days since their goods first left."""
    return P.transfer_aging(_inv(spark, base_dir).deduped(), as_of)


def demand_forecast(spark: SparkSession, base_dir: str, as_of: str = FORECAST_AS_OF) -> DataFrame:
    """Expected demand per key for the week from ``as_of``, from the records received before it."""
    known = F.col("record_ts") < F.timestamp_micros(F.lit(M.instant_micros(as_of)))
    return P.demand_forecast(Inventory(spark, base_dir, record_filter=known).deduped(), as_of)


def order_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units each shop order still holds per SKU, and since when."""
    return P.order_reservations(C.normalize_ecommerce_feed(_feeds(spark, base_dir)[2], distinct=False))


def order_sourcing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which location ships each open shop order, from the stock that warehouses and stores report."""
    warehouse, store, shop = _feeds(spark, base_dir)
    merged = C.merge_channels(C.normalize_warehouse_feed(warehouse), C.normalize_store_feed(store), C.normalize_ecommerce_feed(shop))
    goods = merged.where("source_system <> 'ECOMMERCE'")
    valid = D.valid_events(D.validate_events(jobs.merged_events(goods)))
    stock = checkpointed(fold.stock_levels(fold.fold_input(valid, fold.plan_segments(goods))))
    return P.order_sourcing(order_reservations(spark, base_dir), stock)


def stock_rebalancing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers from locations with stock to spare to those below their reorder point."""
    points = tables.read_reorder_points(spark, tables.table_path(base_dir, "reorder_points"))
    return P.stock_rebalancing(stock_levels(spark, base_dir), points)


def stock_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock replayed from the event log against the published stock-level topic, key by key."""
    return P.stock_parity(stock_levels(spark, base_dir), state_recovery(spark, base_dir))


# Monitoring -----------------------------------------------------------------------
def count_events_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events per type, keyless and out-of-range ones included."""
    return M.count_events_by_type(_inv(spark, base_dir).valid())


def reject_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters per reject reason and source system."""
    return M.reject_reason_summary(_inv(spark, base_dir).dead_letters())


def error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rejected records per arrival hour and source system, flagged above 2%."""
    return M.error_rates(_inv(spark, base_dir).validated())


def processing_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unprocessed records per consumer group and partition after the latest commit."""
    inv = _inv(spark, base_dir)
    offsets = tables.read_consumer_offsets(spark, inv.path("consumer_offsets"))
    return M.processing_lag(inv.raw_records(), offsets)


def partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, keys and the hottest key's share per log partition."""
    return M.partition_load(_inv(spark, base_dir).records())


def audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record and stage: received, rejected, failed, applied, published."""
    inv = _inv(spark, base_dir)
    return M.audit_trail(inv.validated(), inv.segment_plan, inv.has_segments)


# The stock-level topic ------------------------------------------------------------
def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_log_records(spark, tables.table_path(base_dir, "stock_topic"))


def compact_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock-level topic compacted to the newest record per key, tombstoned keys dropped."""
    return TP.compact_latest(_topic(spark, base_dir))


def decode_stock_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic's JSON stock records decoded into typed columns."""
    return TP.decode_stock_topic(_topic(spark, base_dir))


def state_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock state as a replay of the topic leaves it."""
    return TP.state_recovery(_topic(spark, base_dir))


def version_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records whose version skips, repeats or goes backwards."""
    topic = _topic(spark, base_dir)
    decoded = TP.decode_stock_topic(topic).where(F.col("parse_error").isNull())
    return TP.version_gap_report(decoded, fold.plan_segments(topic))


# Raw channel feeds -----------------------------------------------------------------
def _feeds(spark: SparkSession, base_dir: str):
    return (
        tables.read_wms_movements(spark, tables.table_path(base_dir, "wms_movements")),
        tables.read_pos_tickets(spark, tables.table_path(base_dir, "pos_tickets")),
        tables.read_ecom_messages(spark, tables.table_path(base_dir, "ecom_messages")),
    )


def normalize_warehouse_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse movements as canonical events."""
    return C.normalize_warehouse_feed(_feeds(spark, base_dir)[0])


def normalize_store_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store tickets as canonical sale and return events."""
    return C.normalize_store_feed(_feeds(spark, base_dir)[1])


def normalize_ecommerce_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online-shop messages as canonical reservation, release and fulfilment events."""
    return C.normalize_ecommerce_feed(_feeds(spark, base_dir)[2])


def feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats, missing fields, unknown names and late times per raw feed."""
    return C.feed_quality_report(*_feeds(spark, base_dir))


def channel_merge_to_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three feeds merged into one keyed canonical log, written and read back."""
    path = jobs.merge_channels_to_log(spark, base_dir, new_work_dir(spark, "channel-log"))
    return spark.read.parquet(path).select("record_key", *schemas.CANONICAL_COLUMNS)


def channel_stock_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock folded from the three raw feeds; merged log, dead letters and stock are written, stock read back."""
    run = jobs.sync_channels(spark, base_dir, new_work_dir(spark, "channel-stock"))
    return spark.read.schema(schemas.STOCK).parquet(f"{run}/stock_levels")


def resume_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock recovered from the stock-level topic, advanced by the log past the stock consumer's commits."""
    return jobs.resume_from_topic(
        spark,
        tables.table_path(base_dir, "stock_topic"),
        tables.table_path(base_dir, "event_log"),
        tables.table_path(base_dir, "consumer_offsets"),
    )
