"""Words, word hashes and Arrow plumbing shared by the text operators.

A word is a maximal run of characters other than the six ASCII blanks
(space, tab, line feed, vertical tab, form feed, carriage return), which is how
``bytes.split`` cuts the UTF-8 form of a text. Word and window codes are 64-bit
hashes that depend on content alone, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

BLANKS = b" \t\n\v\f\r"
ROWS_PER_BATCH = 500
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python at most ``ROWS_PER_BATCH`` rows at a time, so long texts fit in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df`` within its task (no shuffle)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)

    return df.mapInArrow(run, schema)


def encoded(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


class _WordCodes(dict):
    """Hash of each word, remembered for the most recent distinct words."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_CODES = _WordCodes()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_CODES.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers; every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; empty if there are fewer words."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = codes[:n].copy()
    for i in range(1, width):
        out = out * _MULTIPLIER + codes[i : i + n]
    return mixed(out)
