"""Removal of passages that an earlier document already holds.

A window is 13 consecutive words. Every word covered by a window that also
starts in a document with a smaller id is removed; windows are judged on the
input, not on what is left.

Each window is filed under the smallest hash among its runs of eight words, so
equal windows are filed together wherever they occur, and the text is dealt into
shards by content. Runs that only one document holds leave at once, as hashes.
What remains, short stretches around shared runs, is folded into distinct
stretches, and each shard indexes its own in a compressed FM-index. Streaming
the stretches against it by backward search gives, for every window, the
earliest document that holds it.

Documents that repeat an earlier text whole are settled by a digest before all
this. Null and empty texts have no words. Rows with a null id neither remove
nor lose words. Rows with equal ids count as one document, but each loses the
words of its own text.

Texts are compressed and shuffled once, by id, and what is noted about them are
positions and hashes of 32 bits, so the disk space needed stays a small multiple
of the table's.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.fm_index import FmIndex
from stockpile.llm.storage import dealt_by, saved
from stockpile.llm.text import encoded, map_batches, mixed, window_codes, word_codes

WINDOW = 13
RUN = 8
CHARS_PER_BUCKET = 32_000_000  # of text, whose run hashes one task compares
STRETCHES_PER_SHARD = 25_000  # an index and its search take about 1.2 kB of memory for each
WHOLE = -1  # noted instead of windows for a copy of an earlier text


def filed_windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of consecutive windows filed under one run: the run's hash, the first and the last window."""
    runs = window_codes(codes, RUN)
    if len(codes) < WINDOW:
        return runs[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - RUN + 1).argmin(1) + np.arange(len(codes) - WINDOW + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return runs[at[first]], first, np.append(first[1:], len(at)) - 1


def _packed(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, text`` with compressed texts; the key tells apart texts of one id."""

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        packer = zstandard.ZstdCompressor()
        texts = [packer.compress(encoded(text)) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], batch.schema.names)

    return map_batches(documents.select("doc_id", "text_key", "text"), pack, "doc_id long, text_key long, text binary")


def _words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split()


def _halves(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(32)).astype(np.uint32)


PARCEL = "place long, runs binary, owners binary"


def _parcels(runs: np.ndarray, owners: np.ndarray, place: np.ndarray, places: int) -> list[pa.Array]:
    """Columns of ``PARCEL``: one row for each place that gets any of the ``runs``."""
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(places + 1))
    parts = [(b, order[i:j]) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
    # Steps from owner to owner are small numbers, which compress well.
    columns = [[b for b, _ in parts], [runs[p].tobytes() for _, p in parts], [np.diff(owners[p], prepend=0).tobytes() for _, p in parts]]
    return [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.binary(), pa.binary()])]


def _opened(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all ``parcels`` and their owners."""
    runs = np.frombuffer(b"".join(parcels.column("runs").to_pylist()), np.uint32)
    return runs, np.concatenate([np.cumsum(np.frombuffer(steps, np.int64)) for steps in parcels.column("owners").to_pylist()])


def _shared_runs(documents: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, note``: half the hash of each of a document's runs that other documents hold, too."""
    names = ["place", "runs", "owners"]

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("doc_id").to_numpy()
        found = [np.unique(filed_windows(word_codes(_words(text)))[0]) for text in batch.column("text").to_pylist()]
        runs, owners = np.concatenate(found), np.repeat(ids, [len(x) for x in found])
        return pa.RecordBatch.from_arrays(_parcels(_halves(runs), owners, (runs % np.uint64(buckets)).astype(np.int64), buckets), names)

    def compare(bucket: pa.Table) -> pa.Table:
        runs, owners = _opened(bucket)
        order = np.argsort(runs, kind="stable")
        runs, owners = runs[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
        sizes = np.diff(np.append(starts, len(runs)))
        several = np.repeat(np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts), sizes)
        runs, owners = runs[several], owners[several]
        order = np.argsort(owners, kind="stable")
        runs, owners = runs[order], owners[order]
        place = (mixed(owners.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        return pa.table(_parcels(runs, owners, place, buckets), names)

    def note(place: pa.Table) -> pa.Table:
        runs, owners = _opened(place)
        order = np.argsort(owners, kind="stable")
        ids, firsts = np.unique(owners[order], return_index=True)
        ends = pa.array(np.append(firsts, len(order)), pa.int32())
        notes = pa.ListArray.from_arrays(ends, pa.array(runs[order].view(np.int32), pa.int32()))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "note": notes})

    dealt = map_batches(documents.select("doc_id", "text"), deal, PARCEL)
    shared = dealt.groupBy("place").applyInArrow(compare, PARCEL)
    return shared.groupBy("place").applyInArrow(note, "doc_id long, note array<int>")


def _stretches(documents: DataFrame) -> DataFrame:
    """The words around every shared run: ``doc_id, text_key, first, run, words``; ``note`` tells the runs."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, key, text, note in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "note"))):
            codes = word_codes(_words(text))
            runs, first, last = filed_windows(codes)
            shared = np.isin(_halves(runs), np.array(note, np.int32).view(np.uint32))
            short = _halves(codes)
            for run, a, b in zip(runs[shared].view(np.int64).tolist(), first[shared].tolist(), last[shared].tolist()):
                rows.append((doc_id, key, a, run, short[a : b + WINDOW].tobytes()))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "text_key", "first", "run", "words"]
        )

    return map_batches(documents, cut, "doc_id long, text_key long, first int, run long, words binary")


def earliest_holders(words: list[bytes], holders: np.ndarray) -> list[np.ndarray]:
    """For every window of every stretch the smallest of the ``holders`` of stretches that contain it."""
    sizes = np.array([len(w) // 4 for w in words])
    symbols, text = np.unique(np.frombuffer(b"".join(words), np.uint32), return_inverse=True)
    ends = np.cumsum(sizes)
    text = np.insert(text.astype(np.int64) + 1, ends, 0)  # 0 ends each stretch
    index = FmIndex(text, WINDOW)
    starts = ends - sizes + np.arange(len(sizes))
    windows = sizes - WINDOW + 1
    first = np.concatenate([[0], np.cumsum(windows)[:-1]])
    at = np.repeat(starts - first, windows) + np.arange(windows.sum())
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(text, WINDOW)[at])
    holder = np.append(np.repeat(holders, sizes + 1)[index.order], np.iinfo(np.int64).max)
    bounds = np.unique(np.concatenate([low, high]))  # ranges of different windows don't overlap
    earliest = np.minimum.reduceat(holder, bounds)[np.searchsorted(bounds, low)]
    return np.split(earliest, first[1:])


def _earliest(distinct: DataFrame, shards: int) -> DataFrame:
    """``run, stretch, earliest``: the earliest document of every window of each distinct stretch."""

    def search(shard: pa.Table) -> pa.Table:
        found = earliest_holders(shard.column("words").to_pylist(), shard.column("holder").to_numpy())
        return shard.select(["run", "stretch"]).append_column("earliest", pa.array(found, pa.list_(pa.int64())))

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("run"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(search, "run long, stretch long, earliest array<long>")


def removed_words(n_words: int, windows: np.ndarray) -> np.ndarray:
    """Which words the windows that start at ``windows`` cover."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, windows, 1)
    np.add.at(edges, windows + WINDOW, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` and the ``kept`` text of every row, its words joined by spaces."""
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", F.xxhash64(text).alias("text_key"), "text")
    digests = documents.where("doc_id is not null").select("doc_id", "text_key", F.md5(text).alias("digest"), F.length("text").alias("n"))
    digests = saved(digests, "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = digests.join(first, "digest").where("doc_id > first_id").select("doc_id", "text_key").distinct()
    copies = saved(copies, "copies")
    buckets = math.ceil((digests.agg(F.sum("n")).first()[0] or 1) / CHARS_PER_BUCKET)
    packed = _packed(documents)
    texts = dealt_by(packed.where("doc_id is not null"), "doc_id", buckets)
    copied = copies.groupBy("doc_id").agg(F.collect_list("text_key").alias("copied"))
    originals = texts.join(copied, "doc_id", "left").where("copied is null or not array_contains(copied, text_key)").drop("copied")
    stretches = saved(_stretches(originals.join(_shared_runs(originals, buckets), "doc_id")), "stretches")
    stretch = F.xxhash64("words").alias("stretch")
    distinct = stretches.groupBy("run", "words").agg(F.min("doc_id").alias("holder")).select("run", stretch, "words", "holder")
    distinct = saved(distinct, "distinct")
    shards = math.ceil(distinct.count() / STRETCHES_PER_SHARD)
    earliest = _earliest(distinct, max(shards, 1))
    held_before = F.transform("earliest", lambda holder, i: F.when(holder < F.col("doc_id"), F.col("first") + i))
    windows = (
        stretches.select("doc_id", "text_key", "first", "run", stretch).join(earliest, ["run", "stretch"])
        .select("doc_id", "text_key", F.array_compact(held_before).alias("windows")).where(F.size("windows") > 0)
    )
    windows = windows.unionByName(copies.withColumn("windows", F.array(F.lit(WHOLE))))
    notes = saved(windows.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "windows")).alias("notes")), "notes")
    own = F.filter("notes", lambda n: n["text_key"] == F.col("text_key"))
    noted = texts.join(notes, "doc_id", "left").select("doc_id", "text", F.flatten(F.transform(own, lambda n: n["windows"])).alias("note"))
    without_id = packed.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<int>").alias("note"))

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_removed, digests, texts = [], [], [], []
        for doc_id, text, note in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "note"))):
            words = _words(text)
            if note == [WHOLE]:
                removed = np.full(len(words), len(words) >= WINDOW)
            else:
                removed = removed_words(len(words), np.array(note or [], np.int64))
            kept = b" ".join([word for word, gone in zip(words, removed.tolist()) if not gone])
            n_words.append(len(words))
            n_removed.append(int(removed.sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            texts.append(kept.decode())
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests), pa.array(texts)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    return map_batches(noted.unionByName(without_id), keep, schema)
