"""Reports, monitoring, topic and channel queries against direct Python computations."""

import collections
import datetime as dt
import json
import math

import pytest

import brute_force as B
from conftest import data_dir
from stockpile.operators import topic as TP
from stockpile.plans import table_queries as Q
from test_fold import utc

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def odd():
    d = data_dir("odd")
    raw = B.read_rows(f"{d}/event_log.parquet")
    validated = B.validate(raw)
    valid = B.valid_events(raw)
    log, state = B.fold(valid)
    return {"dir": d, "raw": raw, "validated": validated, "valid": valid, "log": log, "stock": B.stock_levels(valid)}


def keyed(df, *cols):
    return {tuple(utc(r[c]) for c in cols): {k: utc(v) for k, v in r.asDict().items()} for r in df.collect()}


def hour(ts):
    ts = utc(ts)
    return ts.replace(minute=0, second=0, microsecond=0)


def test_count_events_by_type(spark, odd):
    expected = collections.Counter(e["event_type"] for e in odd["valid"])
    got = {r["event_type"]: r["events"] for r in Q.count_events_by_type(spark, odd["dir"]).collect()}
    assert got == dict(expected)


def test_error_rates(spark, odd):
    groups = collections.defaultdict(lambda: [0, 0])
    for r in odd["validated"]:
        g = groups[(hour(r["record_ts"]), r.get("source_system"))]
        g[0] += 1
        g[1] += r["reject_reason"] is not None
    got = keyed(Q.error_rates(spark, odd["dir"]), "window_start", "source_system")
    assert set(got) == set(groups)
    for k, (n, rej) in groups.items():
        assert (got[k]["records"], got[k]["rejected"]) == (n, rej)
        assert got[k]["flagged"] == (rej / n > 0.02)


def test_reject_reason_summary(spark, odd):
    expected = collections.Counter((r["reject_reason"], r.get("source_system")) for r in odd["validated"] if r["reject_reason"])
    got = {k: v["records"] for k, v in keyed(Q.reject_reason_summary(spark, odd["dir"]), "reject_reason", "source_system").items()}
    assert got == dict(expected)


def test_partition_load(spark, odd):
    recs = B.distinct_records(odd["raw"])
    by_part = collections.defaultdict(list)
    for r in recs:
        by_part[r["log_partition"]].append(r)
    got = keyed(Q.partition_load(spark, odd["dir"]), "log_partition")
    for p, rows in by_part.items():
        counts = collections.Counter(r["record_key"] for r in rows if r["record_key"] is not None)
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        g = got[(p,)]
        assert g["records"] == len(rows)
        assert g["key_count"] == len(counts)
        assert g["null_keys"] == sum(r["record_key"] is None for r in rows)
        assert g["top_key"] == top[0]
        assert math.isclose(g["top_key_share"], top[1] / len(rows))
        assert (g["min_offset"], g["max_offset"]) == (min(r["log_offset"] for r in rows), max(r["log_offset"] for r in rows))


def test_processing_lag(spark, odd):
    commits = B.read_rows(f"{odd['dir']}/consumer_offsets.parquet")
    latest = {}
    for c in commits:
        k = (c["consumer_group"], c["log_partition"])
        if k not in latest or (c["committed_at"], c["committed_offset"]) > (latest[k]["committed_at"], latest[k]["committed_offset"]):
            latest[k] = c
    recs = B.distinct_records(odd["raw"])
    got = keyed(Q.processing_lag(spark, odd["dir"]), "consumer_group", "log_partition")
    assert set(got) == set(latest)
    for k, c in latest.items():
        behind = [r for r in recs if r["log_partition"] == k[1] and r["log_offset"] > c["committed_offset"]]
        assert got[k]["lag_records"] == len(behind)
        assert got[k]["oldest_unprocessed"] == (utc(min(r["record_ts"] for r in behind)) if behind else None)


def topic_model(d):
    rows = B.read_rows(f"{d}/stock_topic.parquet")
    decoded = {}
    for r in rows:
        if r["value"] is None:
            continue
        try:
            o = json.loads(r["value"])
            ok = isinstance(o, dict)
        except Exception:
            ok = False
        decoded[(r["log_partition"], r["log_offset"])] = (r, o if ok else None)
    return rows, decoded


def test_compact_latest_and_recovery(spark, odd):
    rows, decoded = topic_model(odd["dir"])
    newest = {}
    for r in rows:
        k = r["record_key"]
        if k not in newest or (r["log_offset"], r["log_partition"]) > (newest[k]["log_offset"], newest[k]["log_partition"]):
            newest[k] = r
    got = keyed(Q.compact_latest(spark, odd["dir"]), "record_key")
    assert set(got) == {(k,) for k, r in newest.items() if r["value"] is not None}
    for (k,), g in got.items():
        assert g["value"] == newest[k]["value"] and g["log_offset"] == newest[k]["log_offset"]
    again = TP.compact_latest(Q.compact_latest(spark, odd["dir"]))
    assert keyed(again, "record_key") == got

    usable = {}
    for r in rows:
        if r["value"] is not None and decoded[(r["log_partition"], r["log_offset"])][1] is None:
            continue
        k = r["record_key"]
        if k not in usable or (r["log_offset"], r["log_partition"]) > (usable[k]["log_offset"], usable[k]["log_partition"]):
            usable[k] = r
    recovered = keyed(Q.state_recovery(spark, odd["dir"]), "record_key")
    assert set(recovered) == {(k,) for k, r in usable.items() if r["value"] is not None}
    for (k,), g in recovered.items():
        o = json.loads(usable[k]["value"])
        assert (g["on_hand"], g["reserved"], g["in_transit"], g["version"], g["last_offset"]) == (
            o["onHand"], o["reserved"], o["inTransit"], o["version"], usable[k]["log_offset"]
        )


def test_version_gap_report(spark, odd):
    rows, decoded = topic_model(odd["dir"])
    by_key = collections.defaultdict(list)
    for (p, off), (r, o) in decoded.items():
        if o is not None:
            by_key[r["record_key"]].append((off, p, o.get("version")))
    expected = {}
    for k, items in by_key.items():
        items.sort()
        for (po, _, pv), (off, _, v) in zip(items, items[1:]):
            if v != pv + 1:
                kind = "gap" if v > pv + 1 else ("repeat" if v == pv else "regress")
                expected[(k, off)] = (po, pv, v, kind)
    got = {k: (g["prev_offset"], g["prev_version"], g["version"], g["kind"]) for k, g in keyed(Q.version_gap_report(spark, odd["dir"]), "record_key", "log_offset").items()}
    assert got == expected


def test_feeds_and_merge(spark, odd):
    d = odd["dir"]
    wms = B.read_rows(f"{d}/wms_movements.parquet")
    pos = B.read_rows(f"{d}/pos_tickets.parquet")
    ecom = B.read_rows(f"{d}/ecom_messages.parquet")
    seqs = {r["seq"] for r in wms} | {r["seq"] for r in pos} | {r["seq"] for r in ecom}
    merged = keyed(Q.channel_merge_to_log(spark, d), "log_offset")
    assert set(merged) == {(s,) for s in seqs}
    for r in pos:
        m = merged[(r["seq"],)]
        expected_type = None if r["is_return"] is None else ("RETURN" if r["is_return"] else "SALE")
        assert m["event_type"] == expected_type
        assert m["quantity_delta"] == (r["units"] if r["units"] is not None else 0)
        key = None if r["item"] is None or r["store"] is None else f"{r['item']}:{r['store']}"
        assert m["record_key"] == key and m["source_system"] == "POS"
    for r in ecom:
        m = merged[(r["seq"],)]
        expected_ts = None if r["epoch_micros"] is None else EPOCH + dt.timedelta(microseconds=r["epoch_micros"])
        assert m["event_ts"] == expected_ts and m["correlation_id"] == r["order_id"]

    quality = keyed(Q.feed_quality(spark, d), "feed")
    one = {r["seq"]: r for r in wms}
    assert quality[("warehouse",)]["row_count"] == len(wms)
    assert quality[("warehouse",)]["messages"] == len(one)
    ids = [r["movement_id"] for r in one.values() if r["movement_id"] is not None]
    assert quality[("warehouse",)]["resent"] == len(ids) - len(set(ids))
    allowed = {"RECEIPT", "TRANSFER_IN", "TRANSFER_OUT", "ADJUSTMENT"}
    assert quality[("warehouse",)]["unknown_types"] == sum(r["movement"] not in allowed for r in one.values())


def test_demand_transfers_and_top_sellers(spark, odd):
    deduped = [e for e in B.dedup(odd["valid"]) if abs(e["quantity_delta"]) <= B.LIMIT]
    demand = collections.defaultdict(lambda: [0, 0, 0, 0])
    sold = collections.Counter()
    legs = collections.defaultdict(lambda: [0, 0, set(), set()])
    for e in deduped:
        q, t = e["quantity_delta"], e["event_type"]
        row = demand[(e["record_key"], utc(e["event_ts"]).date())]
        if t == "SALE":
            row[0] += abs(q)
            sold[e["record_key"]] += abs(q)
        elif t == "RETURN":
            row[1] += q
        elif t == "RESERVATION":
            row[2] += abs(q)
        elif t == "FULFILLMENT":
            row[3] += abs(q)
        if t in ("TRANSFER_OUT", "TRANSFER_IN") and e["correlation_id"] is not None:
            leg = legs[e["correlation_id"]]
            if t == "TRANSFER_OUT":
                leg[0] += abs(q)
                leg[2].add(e["location_id"])
            else:
                leg[1] += q
                leg[3].add(e["location_id"])
    got = {k: [g["sold"], g["returned"], g["reserved"], g["fulfilled"]] for k, g in keyed(Q.daily_demand(spark, odd["dir"]), "record_key", "event_date").items()}
    assert got == dict(demand)
    got = {k[0]: (g["out_units"], g["in_units"], g["out_locations"], g["in_locations"], g["open_units"]) for k, g in keyed(Q.transfer_reconciliation(spark, odd["dir"]), "correlation_id").items()}
    assert got == {c: (o, i, len(ol), len(il), o - i) for c, (o, i, ol, il) in legs.items()}
    top = sorted(sold.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["sales_rank"], r["record_key"], r["sold"]) for r in Q.top_selling_keys(spark, odd["dir"]).orderBy("sales_rank").collect()]
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(top)]


def test_stock_reports(spark, odd):
    stock = odd["stock"]
    by_sku = collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    by_loc = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for s in stock.values():
        a = by_sku[s["sku"]]
        a[0] += 1
        a[1] += s["on_hand"]
        a[2] += s["reserved"]
        a[3] += s["in_transit"]
        a[4] += s["available_to_sell"]
        a[5] += s["available_to_sell"] if s["location_id"] == "ONLINE" else 0
        b = by_loc[s["location_id"]]
        b[0] += 1
        b[1] += s["on_hand"]
        b[2] += s["reserved"]
        b[3] += s["in_transit"]
        b[4] += s["on_hand"] == 0
    got = {k[0]: [g["locations"], g["on_hand"], g["reserved"], g["in_transit"], g["available_to_sell"], g["online_available"]] for k, g in keyed(Q.sku_network_availability(spark, odd["dir"]), "sku").items()}
    assert got == dict(by_sku)
    got = {k[0]: [g["skus"], g["on_hand"], g["reserved"], g["in_transit"], g["out_of_stock"]] for k, g in keyed(Q.location_stock_totals(spark, odd["dir"]), "location_id").items()}
    assert got == dict(by_loc)
    got = {k[0]: g["exposure"] for k, g in keyed(Q.reservation_exposure(spark, odd["dir"]), "record_key").items()}
    assert got == {k: s["reserved"] - s["on_hand"] for k, s in stock.items() if s["reserved"] > s["on_hand"]}


def test_changelog_reports(spark, odd):
    log = odd["log"]
    by_key = collections.defaultdict(list)
    for r in log:
        by_key[r["record_key"]].append(r)
    offsets = {}
    for e in B.applicable(odd["valid"]):
        offsets[(e["record_key"], e["log_offset"])] = e
    clipped, runs, late = {}, {}, {}
    for k, rows in by_key.items():
        prev = {"on_hand": 0, "reserved": 0, "in_transit": 0}
        totals = [0, 0, 0, 0]
        latest = None
        start = None
        n_late, max_gap = 0, None
        for r in rows:
            e = offsets[(k, r["last_offset"])]
            d = B.deltas(e["event_type"], e["quantity_delta"])
            c = [max(0, -(prev[name] + d[i])) for i, name in enumerate(("on_hand", "reserved", "in_transit"))]
            totals = [totals[0] + c[0], totals[1] + c[1], totals[2] + c[2], totals[3] + any(x > 0 for x in c)]
            if r["on_hand"] == 0 and (r["version"] == 1 or prev["on_hand"] > 0):
                start = (r["version"], utc(e["record_ts"]))
            if r["on_hand"] > 0 and r["version"] > 1 and prev["on_hand"] == 0 and start:
                runs[(k, start[0])] = (start[1], r["version"], utc(e["record_ts"]), r["version"] - start[0])
                start = None
            t = utc(e["event_ts"])
            if latest is not None and t < latest:
                n_late += 1
                gap = (latest - t).total_seconds()
                max_gap = gap if max_gap is None else max(max_gap, gap)
            latest = t if latest is None else max(latest, t)
            prev = r
        if start:
            runs[(k, start[0])] = (start[1], None, None, rows[-1]["version"] - start[0] + 1)
        clipped[k] = totals
        if n_late:
            late[k] = (n_late, max_gap)
    got = {k[0]: [g["clipped_on_hand"], g["clipped_reserved"], g["clipped_in_transit"], g["clipped_events"]] for k, g in keyed(Q.clipped_units(spark, odd["dir"]), "record_key").items()}
    assert got == clipped
    got = {k: (g["start_ts"], g["end_version"], g["end_ts"], g["updates"]) for k, g in keyed(Q.stockout_intervals(spark, odd["dir"]), "record_key", "start_version").items()}
    assert got == runs
    got = {k[0]: (g["late_events"], g["max_lateness_seconds"]) for k, g in keyed(Q.late_event_report(spark, odd["dir"]), "record_key").items()}
    assert got.keys() == late.keys()
    for k, (n, gap) in late.items():
        assert got[k][0] == n and math.isclose(got[k][1], gap)


def test_coalesce_and_daily_snapshots(spark, odd):
    log = odd["log"]
    offsets = {(e["record_key"], e["log_offset"]): e for e in B.applicable(odd["valid"])}
    last_per_hour = {}
    last_per_day = {}
    for r in log:
        e = offsets[(r["record_key"], r["last_offset"])]
        last_per_hour[(r["record_key"], hour(e["record_ts"]))] = r["version"]
        last_per_day[(r["record_key"], utc(e["record_ts"]).date())] = r
    got = {k: g["version"] for k, g in keyed(Q.coalesce_updates(spark, odd["dir"]), "record_key", "flush_start").items()}
    assert got == last_per_hour
    snaps = keyed(Q.daily_stock_snapshots(spark, odd["dir"]), "record_key", "stock_date")
    last_day = max(day for _, day in last_per_day)
    first = {}
    for k, day in last_per_day:
        first[k] = min(first.get(k, day), day)
    expected_rows = sum((last_day - day).days + 1 for day in first.values())
    assert len(snaps) == expected_rows
    for (k, day), r in last_per_day.items():
        assert snaps[(k, day)]["version"] == r["version"] and snaps[(k, day)]["on_hand"] == r["on_hand"]


def test_lookups_and_exports(spark, odd):
    stock = odd["stock"]
    got = keyed(Q.lookup_stock_by_keys(spark, odd["dir"], keys=["SKU-42:ONLINE", "SKU-42:ONLINE", "nope"]), "record_key")
    assert set(got) == {("SKU-42:ONLINE",)}
    rng = [r["record_key"] for r in Q.lookup_stock_by_range(spark, odd["dir"]).collect()]
    assert rng == sorted(k for k in stock if "SKU-1000" <= k < "SKU-2")
    assert {r["record_key"] for r in Q.lookup_stock_by_sku(spark, odd["dir"]).collect()} == {k for k, s in stock.items() if s["sku"] == "SKU-42"}
    for r in Q.encode_stock_records(spark, odd["dir"]).collect():
        o = json.loads(r["value"])
        s = stock[r["record_key"]]
        assert (o["onHand"], o["reserved"], o["inTransit"], o["version"], o["availableToSell"], o["totalQuantity"]) == (
            s["on_hand"], s["reserved"], s["in_transit"], s["version"], s["available_to_sell"], s["total_quantity"]
        )
        assert o["lastUpdated"] == utc(s["last_updated"]).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def test_retention_and_audit(spark, odd):
    as_of = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    kept = Q.retention_event_log(spark, odd["dir"]).count()
    assert kept == sum(utc(r["record_ts"]) >= as_of - dt.timedelta(days=30) for r in odd["raw"])
    dead = Q.retention_dead_letters(spark, odd["dir"]).count()
    assert dead == sum(r["reject_reason"] is not None and utc(r["record_ts"]) >= as_of - dt.timedelta(days=7) for r in odd["validated"])
    stages = collections.Counter(r["stage"] for r in Q.audit_trail(spark, odd["dir"]).collect())
    failed = [e for e in odd["valid"] if e["record_key"] is not None and abs(e["quantity_delta"]) > B.LIMIT]
    assert stages == {
        "received": len(odd["validated"]),
        "rejected": sum(r["reject_reason"] is not None for r in odd["validated"]),
        "failed": len(failed),
        "applied": len(odd["log"]),
        "published": len(odd["log"]),
    }


def test_approximate_queries(spark, odd):
    valid = odd["valid"]
    skus = collections.defaultdict(set)
    for e in valid:
        skus[e["location_id"]].add(e["sku"])
    got = {k[0]: g["approx_skus"] for k, g in keyed(Q.approx_distinct_skus_per_location(spark, odd["dir"]), "location_id").items()}
    assert got.keys() == skus.keys()
    for loc, s in skus.items():
        assert abs(got[loc] - len(s)) <= max(1 if len(s) < 20 else 0, 0.05 * len(s))
    keyed_valid = [e for e in valid if e["record_key"] is not None]
    counts = collections.Counter(e["record_key"] for e in keyed_valid)
    heavy = {k[0]: g for k, g in keyed(Q.approx_heavy_keys(spark, odd["dir"]), "record_key").items()}
    assert {k for k, c in counts.items() if c >= 0.01 * len(keyed_valid)} <= heavy.keys()
    assert all(counts[k] >= 0.009 * len(keyed_valid) for k in heavy)
    quant = keyed(Q.approx_quantity_quantiles(spark, odd["dir"]), "event_type")
    by_type = collections.defaultdict(list)
    for e in valid:
        if abs(e["quantity_delta"]) <= B.LIMIT:
            by_type[e["event_type"]].append(abs(e["quantity_delta"]))
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        g = quant[(t,)]
        assert g["events"] == n
        for f, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(f * n)
            positions = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert positions and min(abs(p - exact) for p in positions) <= max(1, 0.01 * n)


def test_duplicates_and_key_checks(spark, odd):
    valid = [e for e in odd["valid"] if e["record_key"] is not None]
    groups = collections.defaultdict(list)
    for e in valid:
        groups[(e["record_key"], e["event_id"])].append(e)
    expected = {k: (len(v), min(e["log_offset"] for e in v), max(e["log_offset"] for e in v), len({e["value"] for e in v}) == 1) for k, v in groups.items() if len(v) > 1}
    got = {k: (g["copies"], g["first_offset"], g["last_offset"], g["same_payload"]) for k, g in keyed(Q.duplicate_event_report(spark, odd["dir"]), "record_key", "event_id").items()}
    assert got == expected
    mismatch = {(e["log_partition"], e["log_offset"]) for e in valid if f"{e['sku']}:{e['location_id']}" != e["record_key"]}
    assert set(keyed(Q.key_payload_mismatch(spark, odd["dir"]), "log_partition", "log_offset")) == mismatch
    deduped = B.stock_levels(B.dedup(odd["valid"]))
    differs = {k for k, s in odd["stock"].items() if (s["on_hand"], s["reserved"], s["in_transit"]) != (deduped[k]["on_hand"], deduped[k]["reserved"], deduped[k]["in_transit"])}
    assert {k[0] for k in keyed(Q.redelivery_impact(spark, odd["dir"]), "record_key")} == differs
