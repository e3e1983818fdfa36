"""SimHash fingerprints and the groups of documents that close ones link.

A fingerprint has 64 bits. Each is the majority of that bit over the hashes of
the text's runs of four words, so texts that share most runs differ in few bits.
Documents whose fingerprints differ in at most ``NEAR`` bits are linked.

Every distinct fingerprint carries a table of its distances to ``PIVOTS`` fixed
reference fingerprints. Two fingerprints that are within ``NEAR`` bits of each
other cannot differ by more in any entry, so nearly all pairs are discarded by
comparing tables, and the rest is verified bit by bit. So that not every pair
of the corpus has to be looked at, fingerprints meet only where they agree on
some blocks of bits, which linked ones always do: ``NEAR`` bits can spoil at
most ``NEAR`` blocks.

Null, empty and blank texts have the fingerprint zero, texts of one to three
words are one run. Equal fingerprints are compared once, however many documents
share them. Rows without an id are linked too; a group without any id has a null
``component_id``.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.functions.sizing import broadcast_if_small
from stockpile.llm.components import connected_components
from stockpile.llm.storage import saved
from stockpile.llm.text import encoded, map_batches, mixed

WORDS = 4
SEED = 42
NEAR = 4
PIVOTS = mixed(np.arange(1, 17, dtype=np.uint64))
CELL = 4_000  # fingerprints that are compared with each other at a time
TASK = 50_000  # fingerprints that a task compares, cell by cell
COMMON = 1_000  # documents above which a fingerprint is joined apart from the others
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text, of which only A to Z are lower-cased."""
    words = encoded(text).translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = max(len(words) - WORDS + 1, 1)
    ends = ends[-runs:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, runs, _AT_ONCE):
        pieces = zip(starts[low : low + _AT_ONCE][: runs - low].tolist(), ends[low : low + _AT_ONCE].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in pieces], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, bits`` of every document; ``bits`` is the fingerprint as a signed integer."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.array([fingerprint(text) for text in batch.column("text").to_pylist()], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return map_batches(documents.select("doc_id", "text"), sign, "doc_id long, bits long")


def block_masks(number: int) -> list[int]:
    """Masks of the bits that linked fingerprints may agree on, one for each choice of blocks that are not spoilt.

    The 64 bits are cut into as few blocks as give each mask enough bits to
    spread ``number`` fingerprints thinly.
    """
    blocks = NEAR + 1
    while number >> (64 * (blocks - NEAR) // blocks) > CELL // 4:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    cut = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(cut, blocks - NEAR)]


def link_near(cells: np.ndarray, bits: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """For every fingerprint the place of the first one that chains of links within its cell lead to.

    ``distances`` are the tables of distances to the pivots. The fingerprints of
    a cell are put in order of their first distance and compared with the next
    one, the next but one and so on, for as long as that distance allows a link.
    """
    order = np.lexsort((bits, distances[:, 0], cells))
    cells, bits, distances = cells[order], bits[order], np.ascontiguousarray(distances[order].T.astype(np.int16))
    root = np.arange(len(bits))
    one, step = np.arange(len(bits)), 0
    while len(one):
        step += 1
        one = one[one + step < len(bits)]
        other = one + step
        reach = (cells[one] == cells[other]) & (distances[0][other] - distances[0][one] <= NEAR)
        one, other = one[reach], other[reach]
        left = root[one] != root[other]
        a, b = one[left], other[left]
        for table in distances[1:]:
            close = np.abs(table[a] - table[b]) <= NEAR
            a, b = a[close], b[close]
        close = np.bitwise_count(bits[a] ^ bits[b]) <= NEAR
        _join(root, a[close], b[close])
    first = np.empty(len(bits), np.int64)
    first[order] = order[root]
    return first


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of every pair; each group is named by its smallest place."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        if len(a):
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root[:] = root[root]


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct fingerprints ``bits`` that chains of close ones connect."""
    number = distinct.count()
    masks = block_masks(number)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("part")) for i, m in enumerate(masks)])
    placed = distinct.select("bits", "distances", F.inline(keys))
    # Fingerprints that agree on a part are dealt into cells: every two blocks of a large group meet in one.
    sizes = placed.groupBy("mask", "part").count().where(F.col("count") > CELL)
    blocks = F.coalesce(F.ceil(F.col("count") / CELL), F.lit(1))
    block = F.pmod(F.xxhash64("bits"), blocks)
    dealt = (
        placed.join(broadcast_if_small(sizes), ["mask", "part"], "left").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("bits", "distances", F.xxhash64("mask", "part", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )
    tasks = 1 + number * len(masks) // TASK

    def compare(group: pa.Table) -> pa.Table:
        bits = group.column("bits").to_numpy()
        distances = np.frombuffer(b"".join(group.column("distances").to_pylist()), np.uint8).reshape(len(bits), -1)
        first = bits[link_near(group.column("cell").to_numpy(), bits.view(np.uint64), distances)]
        linked = first != bits
        return pa.table({"a": bits[linked], "b": first[linked]})

    return dealt.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(compare, "a long, b long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def simhash_components(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` is written in 16 hex digits; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included.
    """
    signed = saved(fingerprints(documents), "fingerprints")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = batch.column("bits").to_numpy().view(np.uint64)
        tables = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.uint8)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.tobytes() for t in tables], pa.binary())], [*batch.schema.names, "distances"])

    shared = signed.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("documents"))
    distinct = saved(map_batches(shared, measure, "bits long, least long, documents long, distances binary"), "pivot-tables")
    links = connected_components(near_links(distinct)).withColumnRenamed("node", "bits")
    rooted = distinct.join(links, "bits", "left").select("bits", "least", "documents", F.coalesce("root", "bits").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = saved(rooted.join(groups, "root").select("bits", "documents", "component_id"), "groups")
    common, rare = (named.where(c).select("bits", "component_id") for c in (F.col("documents") > COMMON, F.col("documents") <= COMMON))
    # The rows of a common fingerprint stay where they are; only the others are shuffled.
    small = broadcast_if_small(common)
    placed = signed.join(small, "bits").unionByName(signed.join(small, "bits", "left_anti").join(rare, "bits"))
    return placed.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
