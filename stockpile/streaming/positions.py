"""Which log positions a stream has passed on, kept as ranges (runs inside Python workers).

A log is read almost from end to end, so what has been seen of it is a few long
ranges of offsets, not millions of single ones. Offsets are dealt into blocks, each
with its own ranges, so that many tasks share the work on one log partition.

This module imports only numpy, pandas and PySpark's state API, so workers
can unpickle the functions without the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor

BLOCK = 1_048_576  # offsets per group; a log with many gaps has few records in each, and every group costs a call
RANGES = "first array<long>, last array<long>"


def covered(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the sorted ranges ``first .. last``."""
    if not len(first):
        return np.zeros(len(offsets), dtype=bool)
    at = np.searchsorted(first, offsets, side="right") - 1
    return (at >= 0) & (offsets <= last[np.maximum(at, 0)])


def extended(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with more offsets in them; neighbours become one."""
    first, last = np.concatenate([first, offsets]), np.concatenate([last, offsets])
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    begins = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1] + 1]))
    return first[begins], last[np.concatenate([begins[1:], [len(first)]]) - 1]


class FirstOfPosition(StatefulProcessor):
    """Passes on the first row of each ``log_offset`` of its group, without the group's ``block``."""

    def init(self, handle) -> None:
        self.ranges = handle.getValueState("ranges", RANGES)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows), ignore_index=True).drop_duplicates("log_offset").drop(columns="block")
        known = self.ranges.get() if self.ranges.exists() else ([], [])
        first, last = (np.array(side, dtype=np.int64) for side in known)
        offsets = frame["log_offset"].to_numpy(dtype=np.int64)
        new = ~covered(first, last, offsets)
        if new.any():
            first, last = extended(first, last, offsets[new])
            self.ranges.update((first.tolist(), last.tolist()))
            yield frame[new]

    def close(self) -> None:
        pass
