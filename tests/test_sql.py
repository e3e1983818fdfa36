"""Queries against SQL statements of their results, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from conftest import data_dir
from stockpile.plans import table_queries as Q
from stockpile.sql_text import compose
from test_fold import utc

TABLES = ["event_log", "stock_topic", "stock_snapshot", "wms_movements", "pos_tickets", "ecom_messages", "consumer_offsets", "reorder_points"]

DEDUPED = {"fold_events": "operators/sql/deduped_fold_events.sql"}

CASES = [
    ("read_event_log", "sources/event_log_records.sql", {}),
    ("normalize_warehouse_feed", "operators/warehouse_events.sql", {}),
    ("normalize_store_feed", "operators/store_events.sql", {}),
    ("normalize_ecommerce_feed", "operators/ecommerce_events.sql", {}),
    ("channel_merge_to_log", "operators/merged_channel_log.sql", {}),
    ("compact_latest", "operators/compacted_stock_topic.sql", {}),
    ("processing_lag", "plans/consumer_lag.sql", {}),
    ("partition_load", "plans/partition_load.sql", {}),
    ("retention_event_log", "plans/retained_event_log.sql", {}),
    ("validate_events", "operators/sql/validate_events.sql", {}),
    ("valid_events", "operators/sql/valid_events.sql", {}),
    ("decode_events", "operators/sql/decode_events.sql", {}),
    ("assign_event_time", "operators/sql/event_times.sql", {}),
    ("dead_letter_routing", "operators/sql/dead_letters.sql", {}),
    ("skip_failed_events", "operators/sql/skipped_events.sql", {}),
    ("event_deltas", "operators/sql/event_deltas.sql", {}),
    ("dedup_events", "operators/sql/first_arrivals.sql", {}),
    ("derive_record_key", "operators/sql/derived_keys.sql", {}),
    ("key_payload_mismatch", "plans/sql/key_mismatches.sql", {}),
    ("count_events_by_type", "plans/sql/event_type_counts.sql", {}),
    ("reject_reason_summary", "plans/sql/reject_reason_counts.sql", {}),
    ("error_rates", "plans/sql/hourly_error_rates.sql", {}),
    ("hourly_event_volume", "plans/sql/hourly_volume.sql", {}),
    ("daily_demand", "plans/sql/daily_demand.sql", {}),
    ("transfer_reconciliation", "plans/sql/transfer_legs.sql", {}),
    ("top_selling_keys", "plans/sql/top_sellers.sql", {}),
    ("stock_changelog", "plans/sql/changelog.sql", {}),
    ("stock_levels", "plans/sql/stock_levels.sql", {}),
    ("stock_levels_deduped", "plans/sql/stock_levels.sql", DEDUPED),
    ("sku_network_availability", "plans/sql/sku_availability.sql", {}),
    ("location_stock_totals", "plans/sql/location_totals.sql", {}),
    ("reservation_exposure", "plans/sql/over_reserved.sql", {}),
    ("lookup_stock_by_range", "operators/sql/keys_in_range.sql", {}),
    ("lookup_stock_by_sku", "operators/sql/keys_of_sku.sql", {}),
    ("stock_as_of_time", "plans/sql/stock_levels.sql", {"fold_events": "operators/sql/fold_events_as_of.sql"}),
    ("apply_late_events", "plans/sql/late_events.sql", {}),
    ("late_event_report", "plans/sql/late_event_counts.sql", {}),
    ("duplicate_event_report", "operators/sql/repeated_event_ids.sql", {}),
    ("retention_dead_letters", "operators/sql/retained_dead_letters.sql", {}),
    ("feed_quality", "operators/feed_profiles.sql", {}),
    ("clipped_units", "plans/sql/clipped_units.sql", {}),
    ("coalesce_updates", "plans/sql/hourly_last_updates.sql", {}),
    ("stockout_intervals", "plans/sql/stockout_runs.sql", {}),
    ("decode_stock_topic", "operators/sql/decoded_topic_records.sql", {}),
    ("state_recovery", "operators/sql/recovered_state.sql", {}),
    ("version_gap_report", "operators/sql/version_gaps.sql", {}),
    ("stock_velocity", "plans/sql/recent_sales.sql", {}),
    ("reorder_candidates", "plans/sql/reorder_candidates.sql", {}),
    ("transfer_aging", "plans/sql/transfer_ages.sql", {}),
    ("order_reservations", "plans/sql/open_orders.sql", {}),
    ("stock_parity", "plans/sql/parity.sql", {}),
    ("channel_stock_sync", "plans/sql/stock_levels.sql", {"fold_events": "operators/sql/channel_fold_events.sql"}),
]


def norm(v):
    v = utc(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck_rows(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql_file,blocks", CASES)
def test_query_matches_sql(spark, sf, query, sql_file, blocks):
    base = data_dir(sf)
    cols, expected = duck_rows(base, compose(sql_file, **blocks))
    got = getattr(Q, query)(spark, base)
    assert sorted(got.columns) == sorted(cols)
    left = sorted((tuple(norm(r[c]) for c in cols) for r in got.collect()), key=repr)
    right = sorted((tuple(norm(r[c]) for c in cols) for r in expected), key=repr)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9)
            else:
                assert x == y, (a, b)
