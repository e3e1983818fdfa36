"""Demand forecasts against what followed, and open transfers on made-up events."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F
from stockpile.plans import planning as P
from stockpile.plans import table_queries as Q

EVENTS = """record_key string, event_id string, log_offset bigint, log_partition int, event_type string,
    quantity_delta bigint, event_ts timestamp, correlation_id string, location_id string"""
AS_OF = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


def test_forecast_errs_no_more_than_repeating_last_week(spark):
    base = data_dir("sf0.01")
    start = dt.date(2026, 2, 25)
    week = dt.timedelta(days=7)

    def units(demand, first):
        days = demand.where((F.col("event_date") >= first) & (F.col("event_date") < first + week))
        return {r[0]: r[1] for r in days.groupBy("record_key").agg(F.sum(F.col("sold") + F.col("fulfilled"))).collect()}

    forecast = {r.record_key: r.forecast_units for r in Q.demand_forecast(spark, base).collect()}
    known = F.col("record_ts") < F.timestamp_micros(F.lit(Q.M.instant_micros(Q.FORECAST_AS_OF)))
    before = units(Q.R.daily_demand(Q.Inventory(spark, base, record_filter=known).deduped()), start - week)
    actual = units(Q.daily_demand(spark, base), start)
    assert forecast and all(v >= 0 for v in forecast.values())
    assert set(before) - {k for k, v in before.items() if v == 0} <= set(forecast)
    error = sum(abs(v - actual.get(k, 0)) for k, v in forecast.items())
    assert error <= sum(abs(before.get(k, 0) - actual.get(k, 0)) for k in forecast)


def test_forecast_of_a_key_first_sold_yesterday_and_of_no_events(spark):
    sale = ("k", "e", 1, 0, "SALE", 7, AS_OF - dt.timedelta(hours=3), None, "L")
    [row] = P.demand_forecast(spark.createDataFrame([sale], EVENTS), AS_OF).collect()
    assert row.record_key == "k" and row.forecast_units > 0
    assert P.demand_forecast(spark.createDataFrame([], EVENTS), AS_OF).count() == 0


def test_transfer_ages_round_down_on_both_sides_of_the_date(spark):
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    departures = {"exact": 2 * day, "short": 2 * day - tick, "later": -tick}
    events = [(c, c, i, 0, "TRANSFER_OUT", -5, AS_OF - d, c, "L") for i, (c, d) in enumerate(departures.items())]
    events.append(("in", "in", 9, 0, "TRANSFER_IN", -5, AS_OF, "inbound only", "L"))
    ages = P.transfer_aging(spark.createDataFrame(events, EVENTS), AS_OF)
    assert {r.correlation_id: r.age_days for r in ages.collect()} == {"exact": 2, "short": 1, "later": -1}
