"""Packing documents into training sequences with little padding.

A document is its token ids followed by id 0. Documents longer than a sequence
are cut into full pieces, after a first piece that holds the remainder; all
others stay whole. Pieces are counted by length, the histogram is planned as
whole sequences (``packing_plan``), and every piece finds its place by its rank
among the pieces of its length, so no task sees more than its share.

Null and empty texts are one token long. Repeated rows are packed like any
others. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile.llm.bpe import text_encoder
from stockpile.llm.packing_plan import plan_sequences
from stockpile.llm.storage import saved
from stockpile.llm.text import map_batches

END = b"\0\0\0\0"
ROWS_PER_RANK_GROUP = 200_000


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Pieces of every document: ``doc_id, piece, start, length, ids_crc32``."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = text_encoder(vocabulary)
        rows, piece, start, length, checksum = [], [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = encoder.encode(text) + END
            total = len(ids) // 4
            first = (total - 1) % capacity + 1
            bounds = [0, *range(first, total + 1, capacity)]
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                rows.append(row)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                checksum.append(zlib.crc32(ids[4 * a : 4 * b]))
        columns = [
            batch.column("doc_id").take(pa.array(rows, pa.int64())),
            pa.array(piece, pa.int32()),
            *(pa.array(x, pa.int64()) for x in (start, length, checksum)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return map_batches(documents.select("doc_id", "text"), cut, schema)


def _ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """``pieces`` with ``rank``, counted from 0 among the pieces of equal length.

    Pieces of one length are dealt into groups of bounded size by a hash, so a
    very common length is numbered by many tasks.
    """
    groups = max(1, -(-rows // ROWS_PER_RANK_GROUP))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = (
        dealt.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
        .drop("n")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("within", F.row_number().over(within))
    return numbered.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within") - 1)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Every piece with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can open.
    """
    pieces = saved(token_pieces(documents, vocabulary, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    spans, sequence = [], 0
    next_rank = np.zeros(capacity + 1, np.int64)
    for lengths, each, copies in plan_sequences(counts):
        offset = 0
        for length, number in zip(lengths.tolist(), each.tolist()):
            spans.append((length, next_rank[length], number, sequence, offset))
            next_rank[length] += copies * number
            offset += length * number
        sequence += copies
    spans = np.array(sorted(spans), np.int64).reshape(-1, 5)
    longest = int(counts.max()) + 1
    starts = spans[:, 0] * longest + spans[:, 1]
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        _, first, number, base, offset = spans[np.searchsorted(starts, length * longest + rank, side="right") - 1].T
        copy, slot = np.divmod(rank - first, number)
        placed = [*batch.columns[:-1], pa.array(base + copy), pa.array(offset + slot * length)]
        return pa.RecordBatch.from_arrays(placed, names)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    ranked = _ranked(pieces, int(counts.sum())).select(*pieces.columns, "rank")
    return map_batches(ranked, place, f"{schema}, sequence_id long, offset long")
