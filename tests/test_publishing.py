"""Published tables, late log rows, strict JSON and complete exports.  The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import exports, ingest
from storelens.plans import collection
from storelens.sources import landed, tables
from storelens.sources.catalog import GAMES_COLUMNS, read_table
from storelens.streaming import requests

NOW = dt.datetime(2026, 7, 1)
LOG = ("request_id long, ts timestamp_ntz, client_id string, endpoint string, app_id long, success boolean, "
       "status_code int, response_time double, error_message string")


def _request(request_id: int, ts: dt.datetime) -> tuple:
    return request_id, ts, "c", "applist", None, True, 200, 0.5, None


def test_rows_ten_days_late_count_and_repeated_ids_do_not(spark, scratch_dir):
    noon = dt.datetime(2026, 3, 20, 12)
    midnight = dt.datetime(2026, 3, 10, 0, 1)
    files = [[_request(1, noon)], [_request(2, noon), _request(1, noon)], [_request(3, midnight)],
             [_request(4, midnight - dt.timedelta(minutes=3))]]
    log = os.path.join(scratch_dir, "log")
    for rows in files:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(log)

    def run(name: str, **options):
        out = os.path.join(scratch_dir, name)
        return requests.request_stats(spark, log, out, os.path.join(out, "_ck"), files_per_batch=1, **options)

    whole = run("whole")
    counts = {r.window_start: r.total for r in whole.collect()}
    assert counts[noon] == 2 and counts[midnight] == 1
    assert counts[dt.datetime(2026, 3, 9, 23, 58)] == 2  # a window across midnight has rows of two files
    run("resumed", max_batches=2)
    assert sorted(run("resumed").collect()) == sorted(whole.collect())
    out = os.path.join(scratch_dir, "health")
    health = requests.request_health(spark, log, out, os.path.join(out, "_ck"), files_per_batch=1).collect()
    assert sum(r.total for r in health) == 4


def test_windows_need_not_be_multiples_of_the_slide(spark):
    rows = [_request(i, dt.datetime(2026, 3, 1, 0, 0, i)) for i in range(0, 60, 5)]
    got = requests.window_stats(spark.createDataFrame(rows, LOG), size_s=25, slide_s=10).collect()
    for r in got:
        assert r.total == sum(r.window_start <= row[1] < r.window_end for row in rows)


def test_readers_never_miss_a_version(spark, scratch_dir, monkeypatch):
    first, second = spark.range(3), spark.range(5)
    tables.write_table(spark, scratch_dir, "t", first)
    publish = tables._publish

    def read_before(spark, base, version, after):
        assert tables.read_current(spark, scratch_dir, "t").count() == 3
        publish(spark, base, version, after)

    monkeypatch.setattr(tables, "_publish", read_before)
    tables.write_table(spark, scratch_dir, "t", second)
    assert tables.read_current(spark, scratch_dir, "t").count() == 5


def test_a_pass_that_fails_and_is_retried_equals_a_clean_one(spark, data_root, scratch_dir, monkeypatch):
    root = f"{data_root}/sf0.001"

    def collect(out: str):
        read = [read_table(spark, root, name) for name in
                ("store_games", "detail_responses", "review_responses", "tried_ids", "review_history")]
        return collection.collect_indie_catalog(*read, NOW, out)

    clean = os.path.join(scratch_dir, "clean")
    expected = collect(clean).count()
    retried = os.path.join(scratch_dir, "retried")
    with monkeypatch.context() as patched:
        patched.setattr(tables, "_publish", lambda *_: (_ for _ in ()).throw(OSError("made up")))
        with pytest.raises(OSError):
            collect(retried)
    with pytest.raises(FileNotFoundError):
        tables.read_log(spark, retried, "tried_ids", collection.COLLECTION)
    assert collect(retried).count() == expected
    tried = [sorted(tables.read_log(spark, out, "tried_ids", collection.COLLECTION).select("app_id", "outcome").collect())
             for out in (clean, retried)]
    assert tried[0] == tried[1] and tried[0]


def test_two_overlapping_passes_lose_no_title(spark, data_root, scratch_dir, monkeypatch):
    start, details, reviews = ({name: read_table(spark, f"{data_root}/sf0.001", name) for name in names} for names in
                               (("store_games", "tried_ids", "review_history"), ("detail_responses",), ("review_responses",)))
    details, reviews = details["detail_responses"], reviews["review_responses"]
    publish, passes = tables._publish, []

    def overtaken_once(spark, base, version, after):
        passes.append(after)
        if len(passes) == 1:  # another pass, over the odd ids, comes first
            collection.continue_collection(start, details.where("app_id % 2 = 1"), reviews, NOW, scratch_dir)
        publish(spark, base, version, after)

    monkeypatch.setattr(tables, "_publish", overtaken_once)
    catalog = collection.continue_collection(start, details.where("app_id % 3 > 0"), reviews, NOW, scratch_dir)
    assert len(passes) == 3
    tried = tables.read_log(spark, scratch_dir, "tried_ids", collection.COLLECTION)
    expected = details.join(start["store_games"], "app_id", "left_anti").join(start["tried_ids"], "app_id", "left_anti")
    assert sorted(r.app_id for r in tried.collect()) == sorted(
        r.app_id for r in expected.where("app_id % 2 = 1 or app_id % 3 > 0").select("app_id").distinct().collect())
    collected = {r.app_id for r in tried.where("outcome = 'collected'").collect()}
    assert collected and catalog.count() == start["store_games"].count() + len(collected)
    assert tables.read_log(spark, scratch_dir, "review_history", collection.COLLECTION).join(catalog, "app_id", "left_anti").isEmpty()


def test_text_after_a_json_value_makes_it_invalid(spark):
    good = '{"7": {"success": true, "data": {"name": "x"}}}'
    bodies = [good, good + " junk", good + "," + good, good[:-3], "", None, " " + good + "\n"]
    rows = spark.createDataFrame([(i, 7, NOW, b) for i, b in enumerate(bodies)],
                                 "response_id long, app_id long, fetched_at timestamp_ntz, body string")
    assert sorted(r.response_id for r in landed.parse_app_details(rows).collect()) == [0, 6]
    reviews = rows.withColumn("body", F.when(F.col("response_id") < 2, F.concat(
        F.lit('{"success": 1}'), F.repeat(F.lit(" x"), F.col("response_id").cast("int")))))
    assert [r.response_id for r in landed.parse_reviews(reviews).collect()] == [0]


def test_null_literals_of_every_type(spark):
    kinds = {"b": T.BooleanType(), "s": T.StringType(), "n": T.LongType(), "d": T.DoubleType(), "t": T.TimestampNTZType(),
             "a": T.ArrayType(T.StringType())}
    schema = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    rows = spark.createDataFrame([(None,) * 6, (False, "it's", 0, 0.5, NOW, ["a", None])], schema)
    got = rows.select(*(exports.sql_literal(field).alias(field.name) for field in schema)).collect()
    assert tuple(got[0]) == ("NULL",) * 6
    assert tuple(got[1]) == ("FALSE", "'it''s'", "0", "0.5", "'2026-07-01 00:00:00'", "ARRAY['a',NULL]")


def test_snapshot_games_have_all_fields(spark, data_root):
    rows = exports.snapshot_rows(read_table(spark, f"{data_root}/sf0.001", "store_games").select(*GAMES_COLUMNS), 50)
    for bare in (False, True):
        document = json.loads(exports.snapshot_document(rows, NOW, "s", bare=bare).first().value)
        games = document if bare else document["games"]
        assert games and all(set(game) == set(exports.SNAPSHOT_COLUMNS) for game in games)


def test_random_candidates_have_no_keyword(spark):
    rows = [(1, i, i + 1, i < 30) for i in range(60)]
    screened = spark.createDataFrame(rows, "page_id long, position int, appid long, has_keyword boolean")
    pool = ingest.sample_candidates(screened, [999], 1000, seed=1, keyword_quota=10, random_quota=100)
    assert {r.appid for r in pool.collect()} == {999, *range(1, 11), *range(31, 61)}
