"""Decoding and validation of log records against the plain-Python model."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import brute_force as B
from conftest import data_dir
from stockpile import schemas
from stockpile.operators import decode as D
from stockpile.operators.topic import decode_stock_topic
from stockpile.operators import encode as E
from stockpile.operators import topic as TP
from stockpile.plans import table_queries as Q
from test_fold import utc

FIELDS = ["event_id", "event_type", "sku", "location_id", "quantity_delta", "source_system", "event_ts", "correlation_id", "user_id", "reason"]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_validation_matches_model(spark, sf):
    d = data_dir(sf)
    expected = {(r["log_partition"], r["log_offset"]): r for r in B.validate(B.read_rows(f"{d}/event_log.parquet"))}
    got = {(r["log_partition"], r["log_offset"]): r.asDict() for r in Q.validate_events(spark, d).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g["reject_reason"] == e["reject_reason"], (k, g, e)
        if e["reject_reason"] in (None, "missing_event_id", "missing_sku", "missing_location_id", "missing_event_type"):
            for f in FIELDS:
                assert utc(g[f]) == utc(e[f]), (k, f, g[f], e[f])


def test_valid_plus_rejected_is_whole_log(spark):
    d = data_dir("odd")
    records = Q.read_event_log(spark, d)
    valid = Q.valid_events(spark, d)
    dead = Q.dead_letter_routing(spark, d)
    assert valid.count() + dead.count() == records.count()
    assert valid.join(dead, ["log_partition", "log_offset"]).count() == 0
    assert records.count() == records.dropDuplicates(["log_partition", "log_offset"]).count()


# Made-up payloads for the edge cases of the decoder and validator.
EDGE_CASES = [
    (None, "null_event"),
    ("", "null_event"),
    (" null ", "null_event"),
    ("{bad", "malformed_json"),
    ("[1]", "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","quantityDelta":"five"}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","quantityDelta":1.5}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","quantityDelta":5.0}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"} xyz', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"}{"b":2}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"},{"b":2}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"},null', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"}]', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"} ] xyz', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"}],[1', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"}],[{"b":2}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"}}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","tags":[{"b":2}]}', None),
    ('{"eventId":"a","eventType":"SALE","sku":"s } ]","locationId":"l"}', None),
    (' {"eventId":"a","eventType":"SALE","sku":"s","locationId":"l"} ', None),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","timestamp":"yesterday"}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","timestamp":"1770481532.5"}', "malformed_json"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","timestamp":1770481532}', None),
    ('{"eventId":"a","eventType":"sale","sku":"s","locationId":"l"}', "unknown_event_type"),
    ('{"eventId":"a","eventType":"SALE ","sku":"s","locationId":"l"}', "unknown_event_type"),
    ("{}", "missing_event_id"),
    ('{"eventId":"   ","eventType":"SALE","sku":"s","locationId":"l"}', "missing_event_id"),
    ('{"eventId":"a","eventType":"SALE","sku":"\\t\\n","locationId":"l"}', "missing_sku"),
    ('{"eventId":"a","eventType":"SALE","sku":"\\u2003","locationId":"l"}', "missing_sku"),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":null}', "missing_location_id"),
    ('{"eventId":"a","eventType":null,"sku":"s","locationId":"l"}', "missing_event_type"),
    ('{"eventId":"a","eventType":"SALE","sku":"\\u00a0","locationId":"l"}', None),
    ('{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","extra":1,"quantityDelta":"7"}', None),
]


def test_edge_cases(spark):
    rows = [(0, i, "k", dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc), v) for i, (v, _) in enumerate(EDGE_CASES)]
    records = spark.createDataFrame(rows, "log_partition int, log_offset bigint, record_key string, record_ts timestamp, value string")
    got = {r["log_offset"]: r["reject_reason"] for r in D.validated_log(records).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(EDGE_CASES)}


def test_times_and_quantities(spark):
    payloads = [
        '{"timestamp":1770481532.531279581,"quantityDelta":-9223372036854775808}',
        '{"timestamp":"2026-02-25T13:40:32.266672226Z","quantityDelta":"107"}',
        '{"timestamp":-1.500000000}',
        '{"timestamp":-86400}',
    ]
    rows = [(0, i, "k", dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc), v) for i, v in enumerate(payloads)]
    records = spark.createDataFrame(rows, "log_partition int, log_offset bigint, record_key string, record_ts timestamp, value string")
    got = {r["log_offset"]: (utc(r["event_ts"]), r["quantity_delta"]) for r in D.decode_events(records).collect()}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert got[0] == (epoch + dt.timedelta(seconds=1770481532, microseconds=531279), -(2**63))
    assert got[1] == (dt.datetime(2026, 2, 25, 13, 40, 32, 266672, tzinfo=dt.timezone.utc), 107)
    assert got[2] == (epoch - dt.timedelta(seconds=1, microseconds=500000), 0)
    assert got[3] == (epoch - dt.timedelta(days=1), 0)


def test_encode_round_trip(spark):
    d = data_dir("odd")
    valid = Q.valid_events(spark, d)
    encoded = E.encode_events(valid)
    joined = encoded.join(valid.select("log_partition", "log_offset", "record_ts"), ["log_partition", "log_offset"])
    decoded = D.decode_events(joined.select("log_partition", "log_offset", "record_key", "record_ts", "value"))
    left = {(r["log_partition"], r["log_offset"]): tuple(utc(r[f]) for f in FIELDS) for r in decoded.collect()}
    right = {(r["log_partition"], r["log_offset"]): tuple(utc(r[f]) for f in FIELDS) for r in valid.collect()}
    assert left == right
    sample = json.loads(encoded.first()["value"])
    assert set(sample) == {"eventId", "eventType", "sku", "locationId", "quantityDelta", "sourceSystem", "timestamp", "correlationId", "userId", "reason"}


def test_times_of_any_year_survive_encoding(spark):
    payload = '{{"eventId":"a","eventType":"SALE","sku":"s","locationId":"l","timestamp":{}}}'
    # Epoch seconds of the years 10000, 294246, -5 and -12000.
    seconds = ["253402300800.123456", "9223339708800", "-62324985600", "-440850643200"]
    rows = [(0, i, "s:l", dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc), payload.format(t)) for i, t in enumerate(seconds)]
    records = spark.createDataFrame(rows, "log_partition int, log_offset bigint, record_key string, record_ts timestamp, value string")
    valid = D.valid_events(D.validated_log(records))
    again = D.decode_events(E.encode_events(valid).withColumn("record_ts", F.current_timestamp()))
    micros = [r[0] for r in again.orderBy("log_offset").select(F.unix_micros("event_ts")).collect()]
    assert micros == [round(float(t) * 1_000_000) if "." not in t else 253402300800123456 for t in seconds]


def test_stock_record_round_trip(spark):
    d = data_dir("odd")
    stock = Q.stock_levels(spark, d)
    encoded = E.encode_stock_records(stock).select(
        F.lit(0).alias("log_partition"),
        F.monotonically_increasing_id().alias("log_offset"),
        "record_key",
        F.col("value"),
    )
    decoded = TP.decode_stock_topic(encoded)
    assert decoded.where(F.col("parse_error").isNotNull()).count() == 0
    cols = ["sku", "location_id", "on_hand", "reserved", "in_transit", "last_updated", "version", "available_to_sell", "total_quantity"]
    left = {r["record_key"]: tuple(utc(r[c]) for c in cols) for r in decoded.collect()}
    right = {r["record_key"]: tuple(utc(r[c]) for c in cols) for r in stock.collect()}
    assert left == right


def test_stock_topic_fields_have_to_be_of_their_kind(spark):
    # Made-up stock records; the second to fourth have a field of the wrong kind, the last has more than an object.
    values = ['{"sku":"s","onHand":5}', '{"sku":"s","onHand":"5"}', '{"sku":7,"onHand":5}', '{"sku":"s","onHand":5.0}', '{"sku":null}', '{"sku":"s"}] x']
    rows = [(0, i, "k", dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc), v) for i, v in enumerate(values)]
    topic = spark.createDataFrame(rows, "log_partition int, log_offset bigint, record_key string, record_ts timestamp, value string")
    errors = {r["log_offset"]: r["parse_error"] for r in decode_stock_topic(topic).collect()}
    assert errors == {0: None, 1: "malformed_json", 2: "malformed_json", 3: "malformed_json", 4: None, 5: "malformed_json"}


def test_payload_fields_are_taken_from_the_parsed_json_in_one_go(spark):
    records = spark.createDataFrame([(0, 1, "A:s", '{"eventId":"e"}', dt.datetime(2026, 2, 2))], schemas.ENVELOPE)
    plan = D.decode_events(records)._jdf.queryExecution().optimizedPlan().toString()
    # All texts at once, then what tells the kind of the quantity and the time.
    assert plan.count("try_variant_get(") <= 7
