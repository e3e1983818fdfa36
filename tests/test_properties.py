"""Properties of the fold over generated event sequences."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as B
from stockpile.operators import fold
from stockpile.operators.dedup import dedup_events

TYPES = sorted(B.EVENT_TYPES)
SCHEMA = (
    "log_partition int, log_offset bigint, record_key string, record_ts timestamp, event_ts timestamp, event_id string, "
    "event_type string, sku string, location_id string, quantity_delta bigint"
)
BASE = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)

event = st.tuples(st.sampled_from(TYPES), st.integers(-50, 50), st.integers(0, 5))
keys = st.dictionaries(st.sampled_from(["A:x", "B:y", "C:z", "D:w"]), st.lists(event, min_size=1, max_size=25), min_size=1)


def rows_for(spec):
    rows, offset = [], 0
    for key, events in spec.items():
        for event_type, q, id_no in events:
            offset += 1
            ts = BASE + dt.timedelta(minutes=offset)
            rows.append((offset % 3, offset, key, ts, ts, f"E{id_no}", event_type, key.split(":")[0], key.split(":")[1], q))
    return rows


def as_events(rows):
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return [dict(zip(names, r)) for r in rows]


def state_of(df):
    return {r["record_key"]: (r["on_hand"], r["reserved"], r["in_transit"], r["version"], r["last_offset"]) for r in df.collect()}


def model_of(events):
    return {k: (s["on_hand"], s["reserved"], s["in_transit"], s["version"], s["last_offset"]) for k, s in B.stock_levels(events).items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=keys, rows_per_segment=st.integers(1, 6))
def test_closed_form_equals_loop_for_any_segmentation(spark, spec, rows_per_segment):
    rows = rows_for(spec)
    events = spark.createDataFrame(rows, SCHEMA)
    expected = model_of(as_events(rows))
    assert state_of(fold.stock_levels(fold.fold_input(events))) == expected
    plan = fold.plan_segments(events, rows_per_segment=rows_per_segment)
    split = fold.fold_input(events, plan)
    assert state_of(fold.stock_levels(split)) == expected
    changelog = fold.stock_changelog(split)
    assert changelog.where("on_hand < 0 or reserved < 0 or in_transit < 0").count() == 0
    assert changelog.count() == sum(v[3] for v in expected.values())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=keys)
def test_dedup_is_idempotent_and_matches_model(spark, spec):
    rows = rows_for(spec)
    events = spark.createDataFrame(rows, SCHEMA)
    once = dedup_events(events)
    twice = dedup_events(once)
    def key(r):
        return (r["record_key"], r["event_id"], r["log_offset"])

    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))
    expected = sorted((e["record_key"], e["event_id"], e["log_offset"]) for e in B.dedup(as_events(rows)))
    assert sorted(map(key, once.collect())) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=keys, cut=st.integers(1, 40))
def test_snapshot_then_remainder_equals_whole(spark, spec, cut):
    rows = rows_for(spec)
    events = spark.createDataFrame(rows, SCHEMA)
    whole = state_of(fold.stock_levels(fold.fold_input(events)))
    first = fold.stock_levels(fold.fold_input(events.where(f"log_offset <= {cut}")))
    rest = fold.drop_seen_events(fold.fold_input(events), first, None)
    resumed = fold.stock_levels(rest, initial=first)
    assert state_of(resumed) == whole
