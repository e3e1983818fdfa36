"""Stock state for the streaming fold (runs inside Python workers).

Spark groups each micro-batch by ``key_group``, a hash of ``record_key``, and calls
the group function with the rows of all of its keys (unordered, possibly in several
Arrow batches) and their state, which is one array per column. The
rows are sorted by key and log position, rows at or below a key's last applied
position are reported instead of applied, and the rest are folded with the
closed form ``x_n = s_n + max(x_0, -m_n)`` in numpy. What Spark and pandas cost per
call is thus paid per group, not per key, and the number of groups is fixed.

This module imports only numpy, pandas and PySpark's state API, so workers
can unpickle the functions without the rest of the package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql import types as T

COUNTERS = ("on_hand", "reserved", "in_transit")

# Groups that the keys of a stream are dealt into. A stream's checkpoint depends on it.
KEY_GROUPS = 512

# What is remembered of a key, and what stands for a key without a state.
_BEFORE_ALL = -(2**63)
NEW_KEY = {
    "on_hand": 0,
    "reserved": 0,
    "in_transit": 0,
    "version": 0,
    "last_offset": _BEFORE_ALL,
    "last_partition": _BEFORE_ALL,
    "sku": None,
    "location_id": None,
    "last_updated_micros": 0,
}
TEXTS = ("sku", "location_id", "record_key")

STATE_STRUCT = T.StructType(
    [T.StructField(name, T.ArrayType(T.StringType() if name in TEXTS else T.LongType())) for name in [*NEW_KEY, "record_key"]]
)

# Event ids that the keys of a group have had, in blocks by hash: 16 bytes for each key and id, joined.
SEEN_KEY, SEEN_VALUE = "block int", "ids binary"
SEEN_BLOCKS, ID_BYTES = 16, 16

OUTPUT_SCHEMA = (
    "record_key string, kind string, sku string, location_id string, on_hand long, reserved long, "
    "in_transit long, last_updated_micros long, version long, last_offset long, log_partition int, batch_max_record_micros long, "
    "previous_on_hand long"
)

OUTPUT_COLUMNS = [
    "record_key",
    "kind",
    "sku",
    "location_id",
    "on_hand",
    "reserved",
    "in_transit",
    "last_updated_micros",
    "version",
    "last_offset",
    "log_partition",
    "batch_max_record_micros",
    "previous_on_hand",
]


def stock_arrays(state) -> dict[str, np.ndarray]:
    """The columns of a group's state (``None``: no key yet) as arrays."""
    columns = [[] for _ in STATE_STRUCT.names] if state is None else state
    return {name: np.array(values, dtype=object if name in TEXTS else np.int64) for name, values in zip(STATE_STRUCT.names, columns)}


def seeded(stock: dict[str, np.ndarray], snapshot: pd.DataFrame) -> dict[str, np.ndarray]:
    """A group's stock with the keys of a snapshot added.

    A snapshot covers every position up to its ``last_offset`` in all
    partitions, so the partition part of the last position is the largest id.
    """
    rows = snapshot.assign(last_partition=2**31 - 1)
    return {name: np.concatenate([values, rows[name].to_numpy(dtype=values.dtype)]) for name, values in stock.items()}


def fold_keys(rows: pd.DataFrame, stock: dict[str, np.ndarray], emit: str = "all", unseen: Callable | None = None):
    """Apply one micro-batch of rows to the stock of their keys.

    Returns ``(output frame or None, new stock or None)``. ``emit`` is ``all`` (one update per
    applied event) or ``last`` (only a key's last update of the batch, so versions may
    skip). ``unseen`` is for a stock that counts each event id once: given event ids and
    offsets in log order per key, it tells which are new and remembers them. The others are reported as
    ``duplicate``; new ones are not applied where ``applies`` is false.
    """
    codes, keys = pd.factorize(rows["record_key"])
    offsets = rows["log_offset"].to_numpy(dtype=np.int64)
    parts = rows["log_partition"].to_numpy(dtype=np.int64)
    order = np.lexsort((parts, offsets, codes))
    codes, offsets, parts = codes[order], offsets[order], parts[order]
    batch_max = rows["record_micros"].groupby(rows["record_key"], sort=False).max().to_numpy(dtype=np.int64)
    # Landed copies of one record are adjacent after the sort; keep the first.
    first = np.ones(len(order), dtype=bool)
    first[1:] = (codes[1:] != codes[:-1]) | (offsets[1:] != offsets[:-1]) | (parts[1:] != parts[:-1])
    order, codes, offsets, parts = order[first], codes[first], offsets[first], parts[first]

    at = pd.Index(stock["record_key"]).get_indexer(keys)  # -1 for a new key, which takes the entry appended here
    before = {name: np.append(stock[name], np.array([blank], dtype=stock[name].dtype))[at] for name, blank in NEW_KEY.items()}
    last_offset, last_part = before["last_offset"][codes], before["last_partition"][codes]
    stale = (offsets < last_offset) | ((offsets == last_offset) & (parts <= last_part))
    reported, fresh = np.flatnonzero(stale), np.flatnonzero(~stale)
    kinds = ["stale"] * len(reported)
    if unseen is not None and len(fresh):
        new = unseen(rows["event_id"].to_numpy()[order[fresh]], offsets[fresh])
        kinds += ["duplicate"] * int((~new).sum())
        reported = np.concatenate([reported, fresh[~new]])
        fresh = fresh[new & rows["applies"].to_numpy(dtype=bool)[order[fresh]]]

    source, of_key = order[fresh], codes[fresh]
    begins = np.flatnonzero(np.diff(of_key, prepend=-1))
    ends = np.append(begins[1:], len(of_key))[: len(begins)] - 1
    columns = {}
    for c in COUNTERS:
        total = pd.Series(rows[f"d_{c}"].to_numpy(dtype=np.int64)[source]).groupby(of_key).cumsum()
        columns[c] = total.to_numpy() + np.maximum(before[c][of_key], -total.groupby(of_key).cummin().to_numpy())
    previous = np.roll(columns["on_hand"], 1)
    touched = of_key[begins]
    previous[begins] = before["on_hand"][touched]
    columns["version"] = before["version"][of_key] + np.arange(1, len(of_key) + 1) - np.repeat(begins, ends - begins + 1)
    columns["last_offset"], columns["last_partition"] = offsets[fresh], parts[fresh]
    columns["last_updated_micros"] = rows["event_micros"].to_numpy(dtype=np.int64)[source]
    for c in ("sku", "location_id"):
        names = np.where(pd.isna(before[c][touched]), rows[c].to_numpy(dtype=object)[source[begins]], before[c][touched])
        columns[c] = np.repeat(names, ends - begins + 1)
    columns["record_key"] = np.asarray(keys, dtype=object)[of_key]

    after = None
    if len(begins):
        added = at[touched] < 0
        place = np.where(added, len(stock["record_key"]) + np.cumsum(added) - 1, at[touched])
        after = {name: np.concatenate([values, columns[name][ends[added]]]) for name, values in stock.items()}
        for name, values in after.items():
            values[place] = columns[name][ends]

    take = ends if emit == "last" else slice(None)
    updates = {name: values[take] for name, values in columns.items()}
    kinds += ["update"] * len(updates["version"])
    if not kinds:
        return None, after

    def padded(values):
        if not len(reported):
            return values
        # Masked integers: floats would round counters above 2^53.
        whole = np.concatenate([np.zeros(len(reported), np.int64), values])
        return pd.arrays.IntegerArray(whole, np.arange(len(whole)) < len(reported))

    nothing = np.full(len(reported), None, dtype=object)
    shown = np.concatenate([codes[reported], of_key[take]])
    frame = {
        "record_key": np.asarray(keys, dtype=object)[shown],
        "kind": np.array(kinds, dtype=object),
        **{c: np.concatenate([nothing, updates[c]]) for c in ("sku", "location_id")},
        **{c: padded(updates[c]) for c in (*COUNTERS, "last_updated_micros", "version")},
        "last_offset": np.concatenate([offsets[reported], updates["last_offset"]]),
        "log_partition": np.concatenate([parts[reported], updates["last_partition"]]).astype(np.int32),
        "batch_max_record_micros": batch_max[shown],
        "previous_on_hand": padded(previous[take]),
    }
    return pd.DataFrame(frame, columns=OUTPUT_COLUMNS), after


def fold_step(record_key, pdf: pd.DataFrame, st, emit: str = "all", seen=None):
    """``fold_keys`` for one key, whose state is a tuple (``None``: a new key).

    ``seen`` is a map state from event ids to the offset of the first event with that id.
    """

    def unseen(ids, offsets):
        new = np.empty(len(ids), dtype=bool)
        for i, (event_id, offset) in enumerate(zip(ids, offsets.tolist())):
            new[i] = not seen.containsKey((event_id,))
            if new[i]:
                seen.updateValue((event_id,), (offset,))
        return new

    stock = stock_arrays(None if st is None else [[value] for value in (*st, record_key)])
    frame, after = fold_keys(pdf.assign(record_key=record_key), stock, emit, None if seen is None else unseen)
    return frame, st if after is None else tuple(after[name].tolist()[0] for name in NEW_KEY)


def _concat(batches) -> pd.DataFrame:
    frames = list(batches)
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


def make_fold(emit: str = "all"):
    """Group function for ``applyInPandasWithState`` over single keys (see ``fold_step``)."""

    def fold_group(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        st = state.get if state.exists else None
        frame, new_state = fold_step(key[0], _concat(batches), st, emit)
        if new_state is not None:
            state.update(new_state)
        if frame is not None:
            yield frame

    return fold_group


def make_group_fold(emit: str = "all"):
    """Group function for ``applyInPandasWithState`` over groups of keys (see ``fold_keys``)."""

    def fold_group(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        frame, after = fold_keys(_concat(batches), stock_arrays(state.get if state.exists else None), emit)
        if after is not None:
            state.update(tuple(values.tolist() for values in after.values()))
        if frame is not None:
            yield frame

    return fold_group


class StockProcessor(StatefulProcessor):
    """The same fold for ``transformWithStateInPandas``, with more state than the stock of a group's keys.

    Keys may start from a snapshot, the operator's initial state: it is read once, when the
    query starts, rather than joined to every micro-batch. With ``dedup`` a map holds the event ids of the
    group's keys, of which a micro-batch reads only the blocks of its own events.
    """

    def __init__(self, emit: str = "all", dedup: bool = False):
        self.emit, self.dedup = emit, dedup

    def init(self, handle) -> None:
        self.state = handle.getValueState("stock", STATE_STRUCT)
        self.seen = handle.getMapState("seen", SEEN_KEY, SEEN_VALUE) if self.dedup else None

    def _stock(self) -> dict[str, np.ndarray]:
        return stock_arrays(self.state.get() if self.state.exists() else None)

    def _unseen(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which ids come for the first time, in this batch and before; they are added to the map."""
        new = ~pd.Series(ids).duplicated().to_numpy()
        blocks = np.frombuffer(b"".join(ids), dtype=np.uint8)[::ID_BYTES] % SEEN_BLOCKS
        for block in np.unique(blocks).tolist():
            here = np.flatnonzero(new & (blocks == block))
            held = bytes(self.seen.getValue((block,))[0]) if self.seen.containsKey((block,)) else b""
            known = {held[i : i + ID_BYTES] for i in range(0, len(held), ID_BYTES)}
            new[here] = [event_id not in known for event_id in ids[here]]
            if new[here].any():
                self.seen.updateValue((block,), (held + b"".join(ids[here][new[here]]),))
        return new

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame, after = fold_keys(_concat(rows), self._stock(), self.emit, self._unseen if self.dedup else None)
        if after is not None:
            self.state.update(tuple(values.tolist() for values in after.values()))
        if frame is not None:
            yield frame

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.state.update(tuple(values.tolist() for values in seeded(self._stock(), initialState).values()))

    def close(self) -> None:
        pass
