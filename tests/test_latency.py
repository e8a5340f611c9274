"""Response-time percentiles of the request log against exact ranks."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from storelens.plans import streams
from storelens.sources.catalog import read_table
from storelens.streaming import requests


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranks_and_counts_on_the_log(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    seen, times, requests_of, timeouts = set(), defaultdict(list), defaultdict(int), defaultdict(int)
    columns = ["request_id", "ts", "endpoint", "success", "response_time", "error_message"]
    for r in read_table(spark, root, "api_requests").where("ts is not null").select(columns).toPandas().itertuples():
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        key = r.endpoint, r.ts.floor("h").to_pydatetime()
        requests_of[key] += 1
        timeouts[key] += r.success is False and "timeout" in (r.error_message or "").lower()
        if r.response_time == r.response_time:
            times[key].append(r.response_time)
    got = streams.latency_percentiles_job(spark, root).collect()
    assert {(r.endpoint, r.hour_start): r.requests for r in got} == requests_of
    for r in got:
        key = r.endpoint, r.hour_start
        exact, n = times[key], len(times[key])
        assert r.timed == n and r.timeout_share == pytest.approx(timeouts[key] / requests_of[key])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not n:
                assert value is None
                continue
            assert value in exact
            assert sum(t < value for t in exact) <= (q + 0.01) * n
            assert sum(t <= value for t in exact) >= (q - 0.01) * n


def test_repeats_late_rows_and_missing_times(spark):
    noon = datetime(2025, 3, 30, 12)  # made-up requests
    rows = [(1, "a", noon, True, 0.5, None), (1, "a", noon, True, 0.5, None), (2, "a", noon + timedelta(minutes=59), False, None, "Read TIMEOUT"),
            (3, "a", noon - timedelta(hours=10), False, None, None), (4, "b", noon, None, 2.0, "timeout")]
    log = spark.createDataFrame(rows, "request_id long, endpoint string, ts timestamp_ntz, success boolean, response_time double, error_message string")
    got = [tuple(r) for r in requests.latency_percentiles(log).orderBy("endpoint", "hour_start").collect()]
    assert got == [("a", noon - timedelta(hours=10), 1, 0, None, None, None, 0.0), ("a", noon, 2, 1, 0.5, 0.5, 0.5, 0.5),
                   ("b", noon, 1, 1, 2.0, 2.0, 2.0, 0.0)]
    assert requests.latency_percentiles(log.where(F.lit(False))).count() == 0
