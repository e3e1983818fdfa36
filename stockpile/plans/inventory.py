"""Lazily built stages of the inventory job over one folder of landed tables.

``Inventory`` names each intermediate result once (records, validated log,
valid events, fold input, stock levels ...) so that every query reuses the
same definitions. Everything is a lazy DataFrame except the hot-key segment
plan, which is computed once per instance from a two-column scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.operators import decode as D
from stockpile.operators import fold
from stockpile.operators.dedup import dedup_events
from stockpile.session import checkpointed
from stockpile.sources import tables
from stockpile.sources.event_log import read_event_log


class Inventory:
    """Stages of the stock job over ``<base_dir>/<table>.parquet`` tables."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        segment_plan: DataFrame | None = None,
        record_filter: F.Column | None = None,
    ):
        """``record_filter`` restricts every stage to log records that pass it.

        It may test any envelope column and reaches the Parquet scan (row-group
        pruning). The fold is per key, so restricting keys first gives exactly
        the rows of those keys.
        """
        self.spark = spark
        self.base_dir = base_dir
        self._plan = segment_plan
        self._record_filter = record_filter

    def path(self, name: str) -> str:
        """Location of one table in the folder."""
        return tables.table_path(self.base_dir, name)

    # Sources -----------------------------------------------------------
    def raw_records(self) -> DataFrame:
        """Event log rows as landed, copies included."""
        records = tables.read_log_records(self.spark, self.path("event_log"))
        if self._record_filter is not None:
            records = records.where(self._record_filter)
        return records

    def decodable_records(self, keyed_only: bool = False) -> DataFrame:
        """Raw records ready for decoding; ``keyed_only`` pushes the key filter into the scan."""
        records = self.raw_records()
        if keyed_only:
            records = records.where(F.col("record_key").isNotNull())
        return tables.spread_input(records)

    def records(self) -> DataFrame:
        """One row per event log record."""
        if self._record_filter is not None:
            return tables.distinct_records(self.raw_records())
        return read_event_log(self.spark, self.path("event_log"))

    def stock_topic(self) -> DataFrame:
        """The landed stock-level topic as raw records."""
        return tables.read_log_records(self.spark, self.path("stock_topic"))

    def snapshot(self) -> DataFrame:
        """The saved stock snapshot."""
        return tables.read_stock_snapshot(self.spark, self.path("stock_snapshot"))

    # Decoding and validation ---------------------------------------------
    def decoded(self, keep_value: bool = False) -> DataFrame:
        """Decoded records, one row per record (copies removed after decoding)."""
        decoded = D.decode_events(tables.spread_input(self.raw_records()), keep_value=keep_value)
        return tables.distinct_records(decoded)

    def validated(self, keep_value: bool = False) -> DataFrame:
        """Every record decoded and validated, one row per record."""
        return D.validated_log(self.raw_records(), keep_value=keep_value, distinct=True)

    def valid(self) -> DataFrame:
        """Valid events, one row per record: filtered before copies are removed."""
        valid = D.valid_events(D.validated_log(self.raw_records(), distinct=False))
        return tables.distinct_records(valid)

    def dead_letters(self) -> DataFrame:
        """Rejected records with raw payload, filtered before copies are removed."""
        rejected = D.dead_letters(D.validated_log(self.raw_records(), keep_value=True, distinct=False))
        return tables.distinct_records(rejected)

    # The fold ---------------------------------------------------------------
    @property
    def segment_plan(self) -> DataFrame:
        """Hot-key offset segments, computed once from a two-column count of the raw log."""
        if self._plan is None:
            self._plan = fold.plan_segments(self.raw_records())
        return self._plan

    @property
    def has_segments(self) -> bool:
        """Whether the log has keys that are folded in several segments."""
        return not self.segment_plan.isEmpty()

    def fold_events(self) -> DataFrame:
        """Fold input from valid events, shuffled once: the fold removes copies while it scans a key.

        Only a key with many records can have a large group of copies. If there is such a key, copies are removed
        first, by an aggregate that reduces them within each input split.
        """
        keyed = D.valid_events(D.validated_log(self.decodable_records(keyed_only=True), distinct=False))
        return fold.fold_input(tables.distinct_records(keyed) if self.has_segments else keyed, self.segment_plan)

    def deduped(self) -> DataFrame:
        """First arrival of each event id per key."""
        return dedup_events(self.valid())

    def deduped_fold_events(self) -> DataFrame:
        """Fold input from the first arrivals only."""
        return fold.fold_input(self.deduped(), self.segment_plan)

    def both_stocks_input(self) -> tuple[DataFrame, DataFrame]:
        """Fold input and first arrivals from one decode of the log.

        The valid events are written once to the checkpoint folder, without payloads.
        """
        valid = checkpointed(self.valid())
        return fold.fold_input(valid, self.segment_plan), dedup_events(valid)

    def stock_levels(self) -> DataFrame:
        """Current stock per key."""
        return fold.stock_levels(self.fold_events())

    def stock_levels_deduped(self) -> DataFrame:
        """Current stock with redelivered ids applied once."""
        return fold.stock_levels(self.deduped_fold_events())

    def changelog(self, details: bool = False) -> DataFrame:
        """The stock record after every applied event; ``details`` adds deltas, clipping and lateness."""
        return fold.stock_changelog(self.fold_events(), details=details, segmented=self.has_segments)
