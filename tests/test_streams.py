"""Streams: a stopped and resumed run ends like one uninterrupted run, and like the batch answer."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.plans.collection import COLLECTION, collect_indie_catalog
from storelens.plans.streams import COLLECT_CATALOG_STREAM_SQL
from storelens.sources import tables
from storelens.sources.catalog import read_table
from storelens.streaming import collection, requests

from tests.duck import assert_same, duckdb_result

c = F.col
NOW = dt.datetime(2026, 7, 1)


def _land_in_files(spark, df, ts: str, parts: int, folder: str) -> str:
    """Write ``df`` as ``parts`` files in time order, one append each (as data lands)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")
    lo, hi = df.agg(F.min(micros), F.max(micros)).collect()[0]
    width = max(1, (hi - lo) // parts + 1)
    bucket = F.floor((micros - F.lit(lo)) / F.lit(width))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _run_collection(spark, root, details, out, max_batches=None):
    return collection.collect_catalog_stream(
        spark, details, read_table(spark, root, "store_games"), read_table(spark, root, "tried_ids"),
        read_table(spark, root, "review_responses"), read_table(spark, root, "review_history"), NOW, out,
        os.path.join(out, "_checkpoint"), files_per_batch=1, max_batches=max_batches)


def test_collection_stream_resumes_to_the_same_result(spark, data_root, scratch_dir):
    root = f"{data_root}/odd"
    details = _land_in_files(spark, read_table(spark, root, "detail_responses"), "landed_at", 4,
                             os.path.join(scratch_dir, "landed"))
    whole = _run_collection(spark, root, details, os.path.join(scratch_dir, "whole"))
    resumed_dir = os.path.join(scratch_dir, "resumed")
    _run_collection(spark, root, details, resumed_dir, max_batches=2)
    resumed = _run_collection(spark, root, details, resumed_dir)
    assert sorted(whole.collect()) == sorted(resumed.collect())
    assert resumed.count() == resumed.select("app_id").distinct().count()
    assert_same(resumed.toPandas(), duckdb_result(root, COLLECT_CATALOG_STREAM_SQL))


def test_batch_pass_goes_on_where_the_stream_stopped(spark, data_root, scratch_dir):
    root = f"{data_root}/odd"
    raw = read_table(spark, root, "detail_responses")
    before = [read_table(spark, root, name) for name in ("store_games", "tried_ids", "review_history")]
    out = os.path.join(scratch_dir, "stream")
    outcomes = _run_collection(spark, root, _land_in_files(spark, raw, "landed_at", 2, os.path.join(scratch_dir, "landed")), out)
    catalog, tried, history = collection.with_streamed(spark, out, *before)
    collected = outcomes.where("outcome = 'collected'").count()
    assert collected and catalog.count() == before[0].count() + collected
    assert tried.count() == before[1].count() + outcomes.count()
    assert history.count() > before[2].count()

    batch = os.path.join(scratch_dir, "batch")
    after = collect_indie_catalog(catalog, raw, read_table(spark, root, "review_responses"), tried, history, NOW, batch)
    assert after.count() == catalog.count()
    assert tables.read_log(spark, batch, "tried_ids", group=COLLECTION).count() == 0


def test_request_stats_resume_matches_batch(spark, data_root, scratch_dir):
    root = f"{data_root}/sf0.001"
    log = _land_in_files(spark, read_table(spark, root, "api_requests"), "ts", 3, os.path.join(scratch_dir, "log"))
    whole_dir, resumed_dir = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "resumed")
    whole = requests.request_stats(spark, log, whole_dir, os.path.join(whole_dir, "_ck"), files_per_batch=1)
    requests.request_stats(spark, log, resumed_dir, os.path.join(resumed_dir, "_ck"), files_per_batch=1,
                           max_batches=1)
    resumed = requests.request_stats(spark, log, resumed_dir, os.path.join(resumed_dir, "_ck"), files_per_batch=1)
    assert sorted(whole.collect()) == sorted(resumed.collect())
    assert_same(resumed.toPandas(), duckdb_result(root, requests.REQUEST_STATS_SQL))


def _made_up_log(spark, folder: str, days: int) -> str:
    """Requests of many days, with rows of every day in every file."""
    rows = spark.range(4000).select(
        c("id").alias("request_id"), F.expr(f"timestamp_ntz'2026-01-01 08:00:00' + make_dt_interval(id % {days}, 0, id % 50)").alias("ts"),
        F.concat(F.lit("made-up-"), c("id") % 3).alias("client_id"), (c("id") % 4 > 0).alias("success"), F.lit(0.5).alias("response_time"))
    rows.repartition(4).write.parquet(folder)
    return folder


@pytest.mark.parametrize("query", [requests.request_stats, requests.request_health])
def test_ids_of_a_day_are_noted_in_one_file(spark, scratch_dir, query):
    log = _made_up_log(spark, os.path.join(scratch_dir, "log"), days=12)
    out = os.path.join(scratch_dir, "out")
    query(spark, log, out, os.path.join(out, "_ck"))
    noted = spark.read.parquet(f"{out}/request_ids")
    assert noted.count() == 4000 and len(noted.inputFiles()) == 12


def test_requests_of_a_minute_are_added_up_in_one_task(spark, scratch_dir):
    log = _made_up_log(spark, os.path.join(scratch_dir, "log"), days=12)
    out = os.path.join(scratch_dir, "out")
    stream = requests.read_log_stream(spark, log, spark.read.parquet(log).schema)
    tasks = requests.add_up(spark, stream, out, "tasks", os.path.join(out, "_ck"),
                            lambda rows: rows.select("ts", F.spark_partition_id().alias("task")).distinct())
    assert tasks.count() == tasks.select("ts").distinct().count() == 300


def test_request_health_matches_batch(spark, data_root, scratch_dir):
    root = f"{data_root}/odd"
    out = os.path.join(scratch_dir, "health")
    got = requests.request_health(spark, os.path.join(root, "api_requests.parquet"), out,
                                  os.path.join(out, "_ck"))
    assert_same(got.toPandas(), duckdb_result(root, requests.REQUEST_HEALTH_SQL))
