"""A plain-Python model of the stock job, giving the expected results in tests.

It decodes, validates and folds row by row, exactly as the rules read, with
no closed forms and no Spark, so the tests compare two independent
implementations.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

EVENT_TYPES = {
    "RECEIPT",
    "TRANSFER_IN",
    "TRANSFER_OUT",
    "ADJUSTMENT",
    "SALE",
    "RETURN",
    "RESERVATION",
    "RELEASE",
    "FULFILLMENT",
}
# Java's Character.isWhitespace set, as code points.
JAVA_WS = {chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x1680,
                            0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006,
                            0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x205F, 0x3000]}
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")
LIMIT = 10**12


def blank(s):
    return s is None or all(ch in JAVA_WS for ch in s)


def read_rows(path):
    return pq.read_table(path).to_pylist()


def distinct_records(rows):
    seen, out = set(), []
    for r in rows:
        k = (r["log_partition"], r["log_offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _text(o, f):
    if f not in o or o[f] is None:
        return None
    x = o[f]
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, Decimal)):
        return str(x)
    return json.dumps(x, separators=(",", ":"))


def parse_instant(x):
    """(timestamp, ok)"""
    if x is None:
        return None, True
    if isinstance(x, str):
        if not ISO.match(x):
            return None, False
        m = re.match(r"^(.*?)(\.(\d+))?(Z|[+-]\d{2}:\d{2})$", x)
        base, frac, zone = m.group(1), m.group(3) or "", m.group(4)
        if len(base) == 16:
            base += ":00"
        t = dt.datetime.fromisoformat(base + ("+00:00" if zone == "Z" else zone))
        micros = int((frac + "000000")[:6])
        return t.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=micros), True
    if isinstance(x, bool):
        return None, False
    if isinstance(x, (int, Decimal)):
        d = Decimal(x)
        whole = int(d)
        frac_micros = int((d - whole) * 1_000_000)
        return EPOCH + dt.timedelta(microseconds=whole * 1_000_000 + frac_micros), True
    return None, False


def parse_quantity(x):
    """(value, ok)"""
    if x is None:
        return 0, True
    if isinstance(x, bool):
        return None, False
    if isinstance(x, int):
        v = x
    elif isinstance(x, str) and re.fullmatch(r"-?[0-9]+", x):
        v = int(x)
    else:
        return None, False
    if not (-(2**63) <= v < 2**63):
        return None, False
    return v, True


def decode(value):
    """(fields dict or None, decode_error)"""
    if value is None or blank(value) or value.strip() == "null":
        return None, "null_event"
    try:
        o = json.loads(value, parse_float=Decimal)
    except Exception:
        return None, "malformed_json"
    if not isinstance(o, dict):
        return None, "malformed_json"
    q, okq = parse_quantity(o.get("quantityDelta"))
    ts, okt = parse_instant(o.get("timestamp"))
    if not (okq and okt):
        return None, "malformed_json"
    et = _text(o, "eventType")
    if et is not None and et not in EVENT_TYPES:
        return None, "unknown_event_type"
    return {
        "event_id": _text(o, "eventId"),
        "event_type": et,
        "sku": _text(o, "sku"),
        "location_id": _text(o, "locationId"),
        "quantity_delta": q,
        "source_system": _text(o, "sourceSystem"),
        "event_ts": ts,
        "correlation_id": _text(o, "correlationId"),
        "user_id": _text(o, "userId"),
        "reason": _text(o, "reason"),
    }, None


def validate(rows):
    """Every distinct record with its fields and reject_reason."""
    out = []
    for r in distinct_records(rows):
        fields, err = decode(r["value"])
        rec = dict(r)
        rec.update(fields or {})
        if err:
            reason = err
        elif blank(fields["event_id"]):
            reason = "missing_event_id"
        elif blank(fields["sku"]):
            reason = "missing_sku"
        elif blank(fields["location_id"]):
            reason = "missing_location_id"
        elif fields["event_type"] is None:
            reason = "missing_event_type"
        else:
            reason = None
        rec["reject_reason"] = reason
        out.append(rec)
    return out


def valid_events(rows):
    out = []
    for r in validate(rows):
        if r["reject_reason"] is None:
            r = dict(r)
            if r["event_ts"] is None:
                r["event_ts"] = r["record_ts"]
            out.append(r)
    return out


def deltas(t, q):
    a = abs(q)
    if t in ("RECEIPT", "RETURN", "ADJUSTMENT"):
        return q, 0, 0
    if t == "TRANSFER_IN":
        return q, 0, -q
    if t in ("TRANSFER_OUT", "SALE"):
        return -a, 0, 0
    if t == "RESERVATION":
        return -a, a, 0
    if t == "RELEASE":
        return a, -a, 0
    if t == "FULFILLMENT":
        return 0, -a, 0
    return 0, 0, 0


def applicable(events):
    return [e for e in events if e["record_key"] is not None and -LIMIT <= e["quantity_delta"] <= LIMIT]


def dedup(events):
    best = {}
    for e in events:
        if e["record_key"] is None:
            continue
        k = (e["record_key"], e["event_id"])
        o = (e["log_offset"], e["log_partition"])
        if k not in best or o < (best[k]["log_offset"], best[k]["log_partition"]):
            best[k] = e
    return list(best.values())


def fold(events, initial=None):
    """Changelog rows (dicts) for applicable events, in log order per key."""
    state = {}
    if initial:
        for k, s in initial.items():
            state[k] = dict(s)
    by_key = {}
    for e in sorted(applicable(events), key=lambda e: (e["log_offset"], e["log_partition"])):
        by_key.setdefault(e["record_key"], []).append(e)
    log = []
    for k, evs in by_key.items():
        s = state.get(k)
        for e in evs:
            if s is None:
                s = {"sku": e["sku"], "location_id": e["location_id"], "on_hand": 0, "reserved": 0, "in_transit": 0, "version": 0}
            dh, dr, dtr = deltas(e["event_type"], e["quantity_delta"])
            s["on_hand"] = max(0, s["on_hand"] + dh)
            s["reserved"] = max(0, s["reserved"] + dr)
            s["in_transit"] = max(0, s["in_transit"] + dtr)
            s["version"] += 1
            s["last_updated"] = e["event_ts"]
            s["last_offset"] = e["log_offset"]
            row = dict(s, record_key=k)
            row["available_to_sell"] = max(0, row["on_hand"])
            row["total_quantity"] = row["on_hand"] + row["in_transit"]
            log.append(row)
        state[k] = s
    return log, state


def stock_levels(events, initial=None):
    _, state = fold(events, initial)
    out = {}
    for k, s in state.items():
        row = dict(s, record_key=k)
        row["available_to_sell"] = max(0, row["on_hand"])
        row["total_quantity"] = row["on_hand"] + row["in_transit"]
        out[k] = row
    return out
