"""Forecasts and success scores: better than guessing, and blind to what they predict.  The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from storelens.operators.prediction import success_probability
from storelens.operators.reviews import distinct_snapshots, forecast_reviews
from storelens.sources.catalog import games_only, read_table


def log_loss(rows):
    known = [(r.success, r.probability) for r in rows if r.success is not None]
    share = sum(s for s, _ in known) / len(known)
    loss = -sum(math.log(p if s else 1 - p) for s, p in known) / len(known)
    return loss / -(share * math.log(share) + (1 - share) * math.log(1 - share))


@pytest.mark.parametrize("genre", [None, "Indie", "Adventure"])
def test_scores_beat_the_overall_share(spark, data_root, genre):
    games = games_only(read_table(spark, f"{data_root}/sf0.1", "store_games"))
    if genre:  # exactly the games of one genre succeed
        games = games.where("app_id % 7 = 0").withColumn("positive_reviews", F.when(F.array_contains("genres", genre), 90).otherwise(10).cast("long")).withColumn(
            "negative_reviews", F.lit(5).cast("long"))
    rows = success_probability(games).collect()
    assert len({r.app_id for r in rows}) == len(rows) == games.count() and all(0 < r.probability < 1 for r in rows)
    assert log_loss(rows) <= (0.5 if genre else 1.05)


def test_own_reviews_do_not_move_a_score(spark, data_root):
    games = games_only(read_table(spark, f"{data_root}/sf0.01", "store_games"))
    before = {r.app_id: r for r in success_probability(games, seed=3).collect()}
    changed = next(r.app_id for r in before.values() if r.success)
    swapped = games.withColumn("positive_reviews", F.when(F.col("app_id") == changed, 0).otherwise(F.col("positive_reviews")))
    after = {r.app_id: r for r in success_probability(swapped.repartition(5), seed=3).collect()}
    assert after[changed].success is not before[changed].success
    assert after[changed].probability == pytest.approx(before[changed].probability, abs=1e-6)


def test_few_or_no_examples(spark, data_root):
    games = games_only(read_table(spark, f"{data_root}/sf0.001", "store_games"))
    unreviewed = games.withColumn("positive_reviews", F.lit(None).cast("long"))
    assert {(r.success, r.probability) for r in success_probability(unreviewed).collect()} == {(None, 0.5)}
    assert success_probability(games.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_backtest_beats_the_latest_total(spark, data_root, scale):
    history = read_table(spark, f"{data_root}/{scale}", "review_history")
    rows = forecast_reviews(history).collect()
    last = {r.app_id: r.last_at for r in rows}
    latest = {}
    for r in distinct_snapshots(history).collect():
        if r.created_at < last[r.app_id]:
            latest[r.app_id] = max(latest.get(r.app_id, (dt.datetime.min, 0, 0)), (r.created_at, r.snapshot_id, r.total_reviews))
    assert {r.app_id for r in rows if r.backtest is not None} == latest.keys()
    assert sum(abs(r.backtest - r.last_total) for r in rows if r.app_id in latest) <= sum(
        abs(latest[r.app_id][2] - r.last_total) for r in rows if r.app_id in latest)
    assert all(r.forecast >= 0 and (r.backtest or 0) >= 0 for r in rows)


def test_backtest_cannot_see_the_last_snapshot(spark):
    rng = random.Random(8)
    rows = []
    for app in range(60):
        total = rng.randint(0, 1000)
        for month in range(1, rng.randint(2, 9)):
            total += rng.randint(-5, 100)
            rows.append([len(rows), app, total, 0, total, 1, "", dt.datetime(2026, month, 1 + app % 20)])
    rows.append([len(rows), 900, 7, 0, 7, 1, "", dt.datetime(2026, 1, 1)])
    schema = ("snapshot_id long, app_id long, total_positive long, total_negative long, total_reviews long, review_score int, "
              "review_score_desc string, created_at timestamp_ntz")
    before = {r.app_id: r for r in forecast_reviews(spark.createDataFrame(rows, schema)).collect()}
    last = {row[1]: i for i, row in enumerate(rows)}
    for i in last.values():
        rows[i][4] = 10 ** 6
    after = {r.app_id: r for r in forecast_reviews(spark.createDataFrame(rows, schema)).collect()}
    assert {app: r.backtest for app, r in after.items()} == {app: r.backtest for app, r in before.items()}
    assert before[900].backtest is None and before[900].forecast == pytest.approx(7, rel=0.5)
    assert forecast_reviews(spark.createDataFrame([], schema)).collect() == []
