"""Success patterns, the market timeline, discounts and the work list on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from storelens.operators.patterns import success_patterns
from storelens.operators.planning import plan_collection
from storelens.operators.prices import discount_effect
from storelens.operators.timeline import market_timeline
from storelens.sources.catalog import read_table
from storelens.sources.landed import parse_app_details, parse_reviews

GAMES = "positive_reviews long, negative_reviews long, genres array<string>, categories array<string>"


def shared_by_games(rows, least):
    """Every set of tags that some games have in common, by intersecting each combination of games found so far."""
    games = [({f"genre:{t}" for t in r[2] if t} | {f"category:{t}" for t in r[3] or [] if t}, r[0] >= 50 and r[0] / (r[0] + r[1]) >= 0.8) for r in rows]
    found = {frozenset(tags) for tags, _ in games}
    while more := {a & b for a, b in itertools.product(found, found)} - found:
        found |= more
    out = {}
    for pattern in found - {frozenset()}:
        having = [ok for tags, ok in games if pattern <= tags]
        if len(having) >= least:
            out[tuple(sorted(pattern))] = (len(having), sum(having))
    return out


@pytest.mark.parametrize("vocabulary,least", [(5, 1), (9, 3), (150, 2)])
def test_patterns_are_all_that_games_have_in_common(spark, vocabulary, least):
    rng = random.Random(vocabulary)
    names = [f"t{i}" for i in range(vocabulary)] + ["", None]
    # The second genre is on every game; copies of a game make its whole set of tags a pattern.
    rows = [(rng.choice([10, 60]), rng.choice([0, 40]), ["Indie", "Everywhere"] + rng.sample(names, 2) * rng.randint(1, 2),
             rng.choice([None, rng.choices(names, k=3)])) for _ in range(40)]
    rows += rows[:9]
    got = success_patterns(spark.createDataFrame(rows, GAMES), least).collect()
    assert len({tuple(r.tags) for r in got}) == len(got)
    assert {tuple(r.tags): (r.games, r.successful_games) for r in got} == shared_by_games(rows, least)


def test_patterns_without_success_or_games(spark):
    rows = spark.createDataFrame([(10, 90, ["Indie"], None)] * 5, GAMES)
    assert [tuple(r) for r in success_patterns(rows).collect()] == [(["genre:Indie"], 5, 0, 0.0, None)]
    assert success_patterns(rows, 6).collect() == [] == success_patterns(rows.limit(0)).collect()


def test_later_responses_leave_earlier_months_alone(spark, data_root):
    details = parse_app_details(read_table(spark, f"{data_root}/odd", "detail_responses"))
    reviews = parse_reviews(read_table(spark, f"{data_root}/odd", "review_responses"))
    whole = sorted(market_timeline(details, reviews).collect())
    until = F.col("fetched_at") < whole[6].month
    assert sorted(market_timeline(details.where(until), reviews.where(until)).collect()) == whole[:6]
    assert market_timeline(details.limit(0), reviews).collect() == []


def test_months_without_responses_keep_the_market(spark, data_root):
    record = parse_app_details(read_table(spark, f"{data_root}/odd", "detail_responses")).where("type = 'game' and not is_free and price_final > 0").limit(1)
    months = [record.withColumn("fetched_at", F.lit(at).cast("timestamp_ntz")).withColumn("type", F.lit(kind))
              for at, kind in (("2025-01-31 23:59:59", "game"), ("2025-04-01", "dlc"))]
    reviews = parse_reviews(read_table(spark, f"{data_root}/odd", "review_responses")).limit(0)
    rows = sorted(market_timeline(months[0].unionByName(months[1]), reviews).collect())
    assert [(r.month.month, r.games, r.avg_paid_price is None) for r in rows] == [(1, 1, False), (2, 1, False), (3, 1, False), (4, 0, True)]


def test_discounts_against_the_usual_pace(spark):
    day = lambda n, hour=0: dt.datetime(2025, 1, n, hour)
    # Title 1: 2 days at full price, 2 days at half price, then an unknown discount.  Title 2 never had a sale.
    periods = spark.createDataFrame([(1, 1, 0, day(2)), (1, 2, 50, day(4)), (1, 3, None, day(6)), (2, 1, 0, day(1))],
                                    "app_id long, version int, price_discount_percent long, valid_from timestamp_ntz")
    history = spark.createDataFrame([(1, 1, 0, day(1)), (2, 1, 99, day(3)), (3, 1, 20, day(3)), (4, 1, 80, day(5)), (5, 1, 100, day(7)), (6, 2, 0, day(1)),
                                     (7, 2, 50, day(9))], "snapshot_id long, app_id long, total_reviews long, created_at timestamp_ntz")
    rows = {r.price_discount_percent: r for r in discount_effect(periods, history).collect()}
    assert {level: (r.titles, r.days, r.reviews_gained, r.expected_reviews) for level, r in rows.items()} == {
        0: (1, 2.0, pytest.approx(40), pytest.approx(40)), 50: (1, 2.0, pytest.approx(40), pytest.approx(40))}
    history = history.withColumn("total_reviews", F.when(F.col("snapshot_id") == 5, 180).otherwise(F.col("total_reviews")))
    rows = {r.price_discount_percent: r.uplift for r in discount_effect(periods, history).collect()}
    assert rows == {0: pytest.approx(40 / 60), 50: pytest.approx(80 / 60)}


def test_work_list_in_order_and_within_the_quota(spark):
    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} long")
    at = [dt.datetime(2025, 1, n) for n in range(1, 5)]
    tried = spark.createDataFrame([(20, at[0], "collected"), (20, at[1], "failed"), (21, at[1], "failed"), (21, at[1], "rejected"), (22, at[1], "failed"),
                                   (30, at[1], "failed")], "app_id long, tried_at timestamp_ntz, outcome string")
    responses = spark.createDataFrame([(30, at[3]), (31, at[0]), (31, at[2]), (20, at[0]), (11, at[0])], "app_id long, fetched_at timestamp_ntz")

    def plan(quota, times=1):
        twice = lambda df: df if times == 1 else df.unionByName(df)
        rows = plan_collection(ids("appid", 10, 11, 12), ids("app_id", 30, 31, 32), twice(tried), twice(responses), quota).collect()
        return [(r.app_id, r.reason, r.window_no) for r in sorted(rows, key=lambda r: r.position)]

    assert plan(5) == [(10, "new", 1), (12, "new", 1), (11, "new", 2), (22, "retry", 2), (20, "retry", 3), (32, "refresh", 3),
                       (31, "refresh", 4), (30, "refresh", 4)]
    assert plan(5, times=2) == plan(5)
    with pytest.raises(ValueError):
        plan(1)
