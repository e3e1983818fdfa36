"""Document quality: fixed rules and boosted trees over text statistics.

Every document gets exact statistics of its whole text. Two fixed rules fail
very short and very repetitive texts; the rest is judged by gradient-boosted
trees fitted to labelled documents, which may only lower a document's score as
it gets more symbols, repeated words or repeated lines.

Null and empty texts have no words and fail the length rule. Repeated rows are
judged alike. Without usable labels the fixed rules alone decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm import boosted_trees
from stockpile.llm.text import BLANKS, encoded, map_batches, window_codes, word_codes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAINING_ROWS = 20_000

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features of the trees and how the score may move as each grows.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
    "distinct_share": 0,
    "upper_share": -1,
    "digit_share": 0,
    "stop_share": 0,
    "line_words": 0,
}
_DIGITS, _UPPER, _STOPS = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?"


def _without(raw: bytes, chars: bytes) -> int:
    """How many of ``chars`` (ASCII) ``raw`` holds."""
    return len(raw) - len(raw.translate(None, chars))


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``STATS`` and the values of ``FEATURES`` for one text."""
    raw = encoded(text)
    words = raw.split()
    n = len(words)
    word_chars = len(text or "") - _without(raw, BLANKS)
    symbols = _without(raw, SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip(BLANKS)]
    duplicate_lines = len(lines) - len(set(lines))
    codes = word_codes(words)
    repeated = 0
    windows = window_codes(codes, 3)
    if len(windows):
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        found = np.zeros(n, bool)
        often = counts[inverse] > 1
        for shift in range(3):
            found[shift : shift + len(windows)] |= often
        repeated = int(found.sum())
    some, chars = max(n, 1), max(word_chars, 1)
    features = [
        np.log1p(n),
        word_chars / some,
        symbols / chars,
        duplicate_lines / max(len(lines), 1),
        repeated / some,
        len(np.unique(codes)) / some,
        _without(raw, _UPPER) / chars,
        _without(raw, _DIGITS) / chars,
        _without(raw, _STOPS) / some,
        n / max(len(lines), 1),
    ]
    return [n, word_chars, symbols, duplicate_lines, repeated], features


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and 0/1 quality of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def fit_quality_model(sample: DataFrame) -> boosted_trees.Forest | None:
    """Boosted trees for the ``quality`` of a bounded ``sample`` of texts; None unless both classes occur."""

    def featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_statistics(text)[1] for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("quality").cast(pa.int32())], ["x", "y"])

    table = map_batches(sample, featurise, "x array<double>, y int").toArrow()
    y = table.column("y").to_numpy().astype(float)
    if len(y) == 0 or y.min() == y.max():
        return None
    x = np.array(table.column("x").to_pylist())
    order = np.lexsort((*x.T, y))  # the rows' order, and so the model, doesn't depend on how tasks ended
    return boosted_trees.train(x[order], y[order], np.array(list(FEATURES.values())))


def judge_quality(documents: DataFrame, model: boosted_trees.Forest | None, threshold: float = 0.5) -> DataFrame:
    """``documents`` with their statistics, ``base_failed``, ``score`` and ``kept``.

    The input's own columns stay, except that columns named like an added one
    are replaced.
    """
    added = {**{name: "long" for name in STATS}, "base_failed": "boolean", "score": "double", "kept": "boolean"}
    documents = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c.lower() not in added))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_statistics(text) for text in batch.column("text").to_pylist()]
        stats = np.array([r[0] for r in rows], np.int64)
        n, repeated = stats[:, 0], stats[:, 4]
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
        score = model.probability(np.array([r[1] for r in rows])) if model else np.ones(len(rows))
        values = [*stats.T, failed, score, ~failed & (score >= threshold)]
        return pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, values)], [*batch.schema.names, *added])

    return map_batches(documents, judge, ", ".join([fields, *(f"{k} {v}" for k, v in added.items())]))
