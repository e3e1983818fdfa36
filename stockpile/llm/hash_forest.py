"""Nearest neighbours by inner product from a forest of sorted hash strings.

Each tree gives every vector a string of 64 bits, the sides of random planes it
lies on, and is kept as the sorted array of these strings: vectors under one
prefix are neighbours in the array. A query descends to its longest matching
prefix in every tree; then all queries ascend together, one bit at a time,
until each has seen enough vectors. What they saw is scored exactly.

Spark sorts the arrays: rows are dealt by range of (tree, string), so a task
holds a stretch of an array of bounded length, whatever the size of the table.
Equal vectors are one entry with their smallest ids, so no number of copies
makes a stretch longer or hides other neighbours.

Vectors that are null, zero, hold null or non-finite components, or differ from
the most common length take no part; nor do null ids. Equal scores go to the
smaller id. With fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.llm.storage import saved
from stockpile.llm.text import map_batches

TREES, TREES_UP_TO = 16, 50_000  # trees of a table of that many vectors; larger ones get more
BITS = 64
SEEN_PER_ROOT = 12.0  # vectors that a query sees in each tree, for each unit of the square root of the table's size
STRETCH = 40_000  # rows of a sorted array in one task, unless queries have to see more
SEED = 20_240_601


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that take part."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", good) & F.exists("vector", lambda x: x != 0)
    )
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def _hashed(entries: DataFrame, length: int, longest: float, trees: int) -> DataFrame:
    """A row per entry and tree, and another one if the entry is searched for: ``tree, bits, is_query, entry, vector``.

    Scaling by the ``longest`` vector and one more dimension make the largest
    inner product the smallest angle.
    """

    def strings(batch: pa.RecordBatch) -> pa.RecordBatch:
        planes = np.random.default_rng(SEED).normal(size=(length + 1, trees * BITS))
        x = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
        norms = np.linalg.norm(x, axis=1)
        asked = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False))
        lift = np.sqrt(np.maximum(longest**2 - norms**2, 0))
        points = np.vstack([np.c_[x, lift], np.c_[x[asked], np.zeros(len(asked))]])
        sides = np.packbits((points @ planes > 0).reshape(-1, BITS), axis=1)
        bits = (sides.view(">u8").astype(np.uint64).ravel() ^ np.uint64(1 << 63)).view(np.int64)  # keeps the order when signed
        rows = np.repeat(np.r_[np.arange(len(x)), asked], trees)
        is_query = np.repeat(np.arange(len(points)) >= len(x), trees)
        raw = pa.array([v.tobytes() for v in x])
        tree = pa.array(np.tile(np.arange(trees, dtype=np.int32), len(points)))
        taken = pa.array(rows)
        columns = [tree, pa.array(bits), pa.array(is_query), batch.column("entry").take(taken), raw.take(taken)]
        return pa.RecordBatch.from_arrays(columns, ["tree", "bits", "is_query", "entry", "vector"])

    return map_batches(entries, strings, "tree int, bits long, is_query boolean, entry long, vector binary")


def forest_size(count: int, k: int) -> tuple[int, int]:
    """Trees for ``count`` vectors, and how many of these a query has to see in each.

    A tree shows a smaller share of a larger table, so the trees grow with its fourth root.
    """
    trees = math.ceil(TREES * max(1.0, count / TREES_UP_TO) ** 0.25)
    return trees, max(10 * k, math.ceil(SEEN_PER_ROOT * math.sqrt(count)))


def ranges_seen(strings: np.ndarray, queries: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the stretch of the sorted ``strings`` under the longest prefix that holds ``enough`` of them."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(strings))
    climbing = np.arange(len(queries))
    for free in range(BITS):
        mask = np.uint64((1 << free) - 1)
        start = np.searchsorted(strings, queries[climbing] & ~mask, side="left")
        end = np.searchsorted(strings, queries[climbing] | mask, side="right")
        done = end - start >= enough
        low[climbing[done]], high[climbing[done]] = start[done], end[done]
        climbing = climbing[~done]
        if not len(climbing):
            break
    return low, high


def _best(scores: np.ndarray, entries: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller entry."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((entries[near], -scores[near]))][:k]


def _search(stretch: pa.Table, enough: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best entries that the queries of one stretch see, tree by tree."""
    tree, is_query = stretch.column("tree").to_numpy(), stretch.column("is_query").to_numpy()
    bits = stretch.column("bits").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
    entry = stretch.column("entry").to_numpy()
    vectors = np.frombuffer(b"".join(stretch.column("vector").to_pylist())).reshape(len(tree), -1)
    for t in np.unique(tree):
        index, asked = (np.flatnonzero((tree == t) & (is_query == q)) for q in (False, True))
        if not len(index) or not len(asked):
            continue
        index = index[np.argsort(bits[index], kind="stable")]
        low, high = ranges_seen(bits[index], bits[asked], enough)
        found = []
        bounds, which = np.unique(np.c_[low, high], axis=0, return_inverse=True)
        for b, (start, end) in enumerate(bounds):
            seen = index[start:end]
            for some in np.array_split(q := asked[which.ravel() == b], -(-len(q) // 256)):
                for query, scores in zip(some, vectors[some] @ vectors[seen].T):
                    best = _best(scores, entry[seen], k)
                    found.append((np.full(len(best), entry[query]), entry[seen[best]], scores[best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query", "found", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, trees: int | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest found for every row of ``vectors`` where ``is_query``."""
    rows = _usable(vectors).withColumn("is_query", is_query)
    order = Window.partitionBy("vector").orderBy("vec_id")
    copies = rows.withColumn("nth", F.dense_rank().over(order)).where(F.col("nth") <= k + 1)
    asked = rows.groupBy("vector").agg(F.min("vec_id").alias("entry"), F.max("is_query").alias("asked"))
    entries = saved(
        copies.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).join(asked, "vector"), "entries"
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest, length = entries.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    grown, enough = forest_size(count, k)
    trees = trees or grown
    stretches = math.ceil(count * trees / max(STRETCH, 5 * enough))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = list(batches)
        if stretch:
            yield from _search(pa.Table.from_batches(stretch), enough, k + 1)

    found = (
        _hashed(entries.select("entry", "asked", "vector"), length, longest, trees)
        .repartitionByRange(stretches, "tree", "bits", "entry")
        .mapInArrow(search, "query long, found long, score double")
        .groupBy("query", "found").agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    best = found.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1)
    ids = best.join(entries.select(F.col("entry").alias("found"), "ids"), "found").select(
        "query", F.explode("ids").alias("vec_id"), "score"
    )
    lists = ids.groupBy("query").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1).alias("near")
    )
    queries = rows.where("is_query").select("vec_id", "vector").distinct().join(entries.select("vector", "entry"), "vector")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.select(F.col("vec_id").alias("query_id"), F.col("entry").alias("query")).join(lists, "query")
        .select("query_id", F.posexplode(others).alias("at", "n"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score"))
    )
