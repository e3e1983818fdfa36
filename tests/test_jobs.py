"""Batch jobs: outputs, side outputs and reruns."""

from pyspark.sql import functions as F

from conftest import data_dir
from stockpile import sinks
from stockpile.plans import jobs
from stockpile.plans import table_queries as Q
from stockpile.session import new_work_dir


def test_sync_batch_writes_side_outputs_and_reruns_into_a_new_run(spark):
    d = data_dir("odd")
    out = new_work_dir(spark, "sync-test")
    first = jobs.stock_sync_batch(spark, f"{d}/event_log.parquet", out)
    dead = spark.read.parquet(first.dead_letters)
    assert dead.count() == Q.dead_letter_routing(spark, d).count()
    assert dead.where(F.col("reject_reason").isNull()).count() == 0
    skipped = spark.read.parquet(first.skipped)
    assert skipped.count() == Q.skip_failed_events(spark, d).count() > 0
    second = jobs.stock_sync_batch(spark, f"{d}/event_log.parquet", out)
    assert second.run_dir != first.run_dir
    assert sinks.latest_run_dir(spark, out, "stock_levels") == second.stock_levels
    a = {tuple(r) for r in spark.read.parquet(first.stock_levels).collect()}
    b = {tuple(r) for r in spark.read.parquet(second.stock_levels).collect()}
    assert a == b


def test_published_records_never_tombstones_and_latest_is_stock(spark):
    d = data_dir("odd")
    published = Q.stock_levels_publish(spark, d)
    assert published.where(F.col("value").isNull()).count() == 0
    latest = published.groupBy("record_key").agg(F.max("version").alias("version"))
    stock = Q.stock_levels(spark, d).select("record_key", "version")
    assert {tuple(r) for r in latest.collect()} == {tuple(r) for r in stock.collect()}
