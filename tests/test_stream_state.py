"""The streaming fold's per-key function, driven directly with pandas batches."""

import datetime as dt
import random

import pandas as pd

from stockpile import schemas
from stockpile.streaming import jobs
from stockpile.streaming.fold_state import fold_step, make_fold, make_group_fold


class State:
    """A stand-in for Spark's GroupState holding one tuple."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def batch(rows):
    cols = ["log_offset", "log_partition", "event_id", "sku", "location_id", "d_on_hand", "d_reserved", "d_in_transit", "event_micros", "record_micros"]
    return pd.DataFrame(rows, columns=cols)


def run(fold, state, rows):
    frames = list(fold(("K",), iter([batch(rows)]), state))
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def test_fold_across_batches_reports_stale_and_copies():
    fold = make_fold()
    state = State()
    # SALE 5 then RECEIPT 10, delivered out of order and with a landed copy.
    out = run(fold, state, [(2, 0, "b", "S", "L", 10, 0, 0, 20, 20), (1, 0, "a", "S", "L", -5, 0, 0, 10, 10), (2, 0, "b", "S", "L", 10, 0, 0, 20, 20)])
    updates = out[out.kind == "update"]
    assert list(updates.version) == [1, 2] and list(updates.on_hand) == [0, 10]
    out = run(fold, state, [(2, 0, "b", "S", "L", 10, 0, 0, 20, 20), (3, 0, "c", "S", "L", -4, 4, 0, 30, 30)])
    assert list(out.kind) == ["stale", "update"]
    assert list(out[out.kind == "update"].on_hand) == [6]
    assert state.get[:5] == (6, 4, 0, 3, 3)


class Seen(dict):
    """A stand-in for Spark's map state."""

    containsKey = dict.__contains__
    updateValue = dict.__setitem__


def test_ids_count_once_even_if_their_event_was_skipped():
    seen, state = Seen(), None
    rows = batch([(1, 0, "a", "S", "L", 3, 0, 0, 1, 1), (2, 0, "a", "S", "L", 3, 0, 0, 2, 2), (3, 0, "b", "S", "L", 1, 0, 0, 3, 3), (4, 0, "c", "S", "L", 0, 0, 0, 4, 4)])
    out, state = fold_step("K", rows.assign(applies=[True, True, True, False]), state, "last", seen)
    assert sorted(out.kind) == ["duplicate", "update"]
    update = out[out.kind == "update"].iloc[0]
    assert (update.on_hand, update.version, update.last_offset) == (4, 2, 3)
    rows = batch([(5, 0, "a", "S", "L", 3, 0, 0, 5, 5), (6, 0, "c", "S", "L", 9, 0, 0, 6, 6)])
    out, state = fold_step("K", rows.assign(applies=True), state, "last", seen)
    assert list(out.kind) == ["duplicate", "duplicate"] and seen == {("a",): (1,), ("b",): (3,), ("c",): (4,)}


def test_redelivery_of_a_skipped_event_is_ignored_in_a_stream(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "updates")
    payload = '{{"eventId":"{}","eventType":"RECEIPT","sku":"s","locationId":"l","quantityDelta":{}}}'
    for offset, (event_id, units) in enumerate([("a", 9), ("b", -(2**63)), ("b", 5), ("a", 9), ("c", 1)]):
        row = (0, offset, "s:l", payload.format(event_id, units), dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc))
        spark.createDataFrame([row], schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(log)
        if offset in (1, 4):
            updates = jobs.stock_updates(jobs.read_log_stream(spark, log), dedup=True)
            jobs.start_file_sink(updates, out, str(tmp_path / "checkpoint")).awaitTermination()
    assert jobs.current_stock(spark.read.parquet(out)).first().on_hand == 10


def test_large_counters_stay_exact_beside_stale_rows():
    fold, state = make_fold(), State()
    large = 2**53 + 1
    run(fold, state, [(1, 0, "a", "S", "L", large - 2, 0, 0, 1, 1)])
    out = run(fold, state, [(1, 0, "a", "S", "L", large - 2, 0, 0, 1, 1), (2, 0, "b", "S", "L", 2, 0, 0, 2, 2)])
    assert list(out.kind) == ["stale", "update"]
    assert out.on_hand.isna().tolist() == [True, False] and out.on_hand[1] == large


def test_a_group_of_keys_folds_in_one_call_like_each_key_alone():
    draw, group, alone = random.Random(3), State(), {key: State() for key in "abcde"}
    for first in (0, 40, 80):
        # Offsets overlap with the batch before, so some rows are stale; some keys are new.
        keys = "abcde"[: 3 + first // 40]
        rows = [(draw.choice(keys), offset, offset % 2) for offset in range(max(0, first - 10), first + 40)]
        rows = [(k, o, p, str(o), f"sku {o}", "L", draw.randint(-9, 9), draw.randint(-9, 9), 0, o, o) for k, o, p in rows]
        draw.shuffle(rows)
        together = pd.concat(make_group_fold()((7,), iter([batch([r[1:] for r in rows]).assign(record_key=[r[0] for r in rows])]), group))
        for key in keys:
            expected = pd.concat(make_fold()((key,), iter([batch([r[1:] for r in rows if r[0] == key])]), alone[key]))
            found = together[together.record_key == key]
            assert found.astype(object).where(found.notna(), None).values.tolist() == expected.astype(object).where(expected.notna(), None).values.tolist()
    assert {key: state for *state, key in zip(*group.value)} == {key: list(state.value) for key, state in alone.items()}
