"""Literal cases for the catalog rules, tiers, dates and the per-record validator.

Rows here are built by the tests; the titles and companies are made up for
the tests, except where a rule names real publishers.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.dates import parse_release_date
from storelens.operators import labels, validation
from storelens.sources.catalog import GAMES_COLUMNS

GAME_SCHEMA = (
    "app_id bigint, name string, type string, is_free boolean, detailed_description string, "
    "short_description string, developers array<string>, publishers array<string>, price_currency string, "
    "price_initial bigint, price_final bigint, price_discount_percent bigint, release_date_text string, "
    "release_date_coming_soon boolean, platforms_windows boolean, platforms_mac boolean, platforms_linux boolean, "
    "genres array<string>, categories array<string>, positive_reviews bigint, negative_reviews bigint, "
    "total_reviews bigint, recommendation_score double, created_at timestamp_ntz, updated_at timestamp_ntz"
)


def game(**values):
    row = {c: None for c in GAMES_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in GAMES_COLUMNS)


# Each case: (name, type, genres, categories, developers, publishers, expected keep).
COLLECTOR_CASES = [
    ("Meadow Tale", "game", ["Indie", "Simulation"], [], ["Fox Den"], ["Fox Den"], True),
    ("Iron Path", "game", ["Action"], [], ["North Forge"], ["North Forge"], True),
    ("Iron Path", "game", ["Action"], [], ["North Forge"], ["Blue Harbor"], True),
    ("Iron Path", "game", ["Action"], [], ["North Forge"], ["Valve"], False),
    ("Iron Path", "game", ["Action"], [], ["North Forge"], ["Electronic Arts"], False),
    ("", "game", ["Indie"], [], ["North Forge"], ["North Forge"], False),
    (None, "game", ["Indie"], [], ["North Forge"], ["North Forge"], False),
    ("Iron Path", "game", None, [], ["North Forge"], ["North Forge"], False),
    ("Iron Path", "game", [], [], ["North Forge"], ["North Forge"], False),
    ("Iron Path DLC", "game", ["Indie"], [], ["North Forge"], ["North Forge"], False),
    ("Iron Path Demo", "game", ["Indie"], [], ["North Forge"], ["North Forge"], False),
    ("Iron Path", "application", ["Indie"], [], ["North Forge"], ["North Forge"], False),
    ("Iron Path", "game", ["Indie", "Action", "RPG"], [], [], ["Blue Harbor"], True),
    ("Iron Path", "game", ["Indie"], [], [], ["Blue Harbor"], False),
    ("Iron Path", "game", ["Action"], ["Indie"], ["A", "B", "C"], ["Blue Harbor"], True),
    ("Iron Path", "game", ["INDIE"], [], ["A", "B", "C"], ["Blue Harbor"], True),
    ("Iron Path", "game", ["Independent"], [], ["A", "B", "C"], ["Blue Harbor"], True),
    ("Iron Path", "game", ["Action"], [], ["A", "B", "C"], ["Blue Harbor"], False),
    # Substring matching: 'ea' inside a publisher word rejects, 'demo' inside 'Demon' rejects.
    ("Hollow Knightly", "game", ["Indie"], [], ["Team Cherry"], ["Team Cherry"], False),
    ("Demon Gate", "game", ["Indie"], [], ["Fox Den"], ["Fox Den"], False),
]


def test_collector_gate_truth_table(spark):
    rows = [(i, *case[:6]) for i, case in enumerate(COLLECTOR_CASES)]
    df = spark.createDataFrame(rows, "i int, name string, type string, genres array<string>, "
                                     "categories array<string>, developers array<string>, publishers array<string>")
    got = dict(df.select("i", R.indie_collector(F.col("name"), F.col("type"), F.col("genres"), F.col("categories"),
                                                F.col("developers"), F.col("publishers")).alias("k")).collect())
    assert [got[i] for i in range(len(COLLECTOR_CASES))] == [case[6] for case in COLLECTOR_CASES]


def test_api_rule_is_permissive(spark):
    df = spark.createDataFrame([
        (["Casual"], [], ["Ubisoft"]), (["Action"], [], ["Ubisoft Montreal"]), (["Action"], [], []),
        ([], ["Indie"], ["Valve"]), (None, None, None),
    ], "genres array<string>, categories array<string>, publishers array<string>")
    got = [r[0] for r in df.select(R.indie_api(F.col("genres"), F.col("categories"), F.col("publishers"))).collect()]
    assert got == [True, False, True, True, True]


def test_catalog_indie_rules(spark):
    df = spark.createDataFrame([
        (1, ["Indie"], ["A"], ["B"]),
        (2, [" Indie"], ["A"], ["B"]),
        (3, ["INDIE"], ["A"], ["B"]),
        (4, ["Action"], ["A", "A"], ["A"]),
        (5, ["Action"], [], []),
        (6, None, ["A"], ["A"]),
        (7, ["Indie Arcade"], ["A", "B", "C"], ["A", "B", "C"]),
    ], "app_id bigint, genres array<string>, developers array<string>, publishers array<string>")
    got = {r.app_id: (r.analyzer, r.migration, r.substring, r.exact) for r in labels.indie_rules(df).collect()}
    assert got[1] == (True, True, True, True)
    assert got[2] == (True, False, True, False)
    assert got[3] == (False, False, False, False)
    assert got[4] == (True, True, False, False)
    assert got[5] == (True, False, False, False)
    assert got[6] == (False, True, False, False)
    assert got[7] == (True, False, True, False)


@pytest.mark.parametrize("cents,free,expected", [
    (0, False, ("Free", "Free", "low", "low", "free", None)),
    (0, True, ("Free", "Free", "free", "free", "free", None)),
    (499, False, ("Budget ($0-5)", "$0-$5", "low", "low", "low", "$0-5")),
    (500, False, ("Mid-range ($5-15)", "$0-$5", "mid", "low", "low", "$0-5")),
    (1000, False, ("Mid-range ($5-15)", "$5-$10", "mid", "mid", "mid", "$5-10")),
    (1500, False, ("Premium ($15-30)", "$10-$20", "high", "mid", "mid", "$10-20")),
    (3000, False, ("AAA ($30+)", "$20-$30", "premium", "high", "high", "$20-50")),
    (10000, False, ("AAA ($30+)", "$30+", "premium", "premium", "premium", "$50+")),
    (10001, False, ("AAA ($30+)", "$30+", "premium", "premium", "premium", None)),
    (-100, False, ("Budget ($0-5)", "$0-$5", "low", "low", "low", None)),
    (None, False, ("AAA ($30+)", "$30+", "premium", "premium", "premium", None)),
    (999, True, ("Free", "$5-$10", "free", "free", "mid", "$5-10")),
])
def test_price_tier_edges(spark, cents, free, expected):
    df = spark.createDataFrame([(1, cents, free)], "app_id bigint, price_final bigint, is_free boolean")
    row = labels.price_tiers(df).collect()[0]
    assert (row.analyst, row.six_band, row.view, row.dashboard_sql, row.dashboard, row.cut) == expected


def test_seed_titles_are_highly_successful(spark):
    df = spark.createDataFrame([(413150, 98000, 2000), (367520, 85000, 3000), (391540, 75000, 2500)],
                               "app_id bigint, positive_reviews bigint, negative_reviews bigint")
    assert {r.tier for r in labels.success_labels(df).collect()} == {"Highly Successful"}


def test_ratings_with_no_reviews(spark):
    df = spark.createDataFrame([(1, 0, 0, 0), (2, None, 5, 5), (3, 10, 0, 12)],
                               "app_id bigint, positive_reviews bigint, negative_reviews bigint, total_reviews bigint")
    got = {r.app_id: r for r in labels.ratings(df).collect()}
    assert (got[1].of_total, got[1].of_sum, got[1].view, got[1].percent_75, got[1].smoothed, got[1].percent) == \
        (0.0, 0.0, None, 75.0, 0.0, 0.0)
    assert got[2].smoothed is None and got[2].of_sum == 0.0 and got[2].percent_75 == 0.0
    assert got[3].of_total == pytest.approx(10 / 12) and got[3].view == pytest.approx(10 / 12)


@pytest.mark.parametrize("text,expected", [
    ("14 Mar, 2019", dt.date(2019, 3, 14)), ("Mar 14, 2019", dt.date(2019, 3, 14)),
    ("March 14, 2019", dt.date(2019, 3, 14)), ("14 march, 2019", dt.date(2019, 3, 14)),
    ("2019-03-14", dt.date(2019, 3, 14)), ("3/14/2019", dt.date(2019, 3, 14)),
    ("Mar 2019", dt.date(2019, 3, 1)), ("2019", dt.date(2019, 1, 1)), ("\t 2019  ", dt.date(2019, 1, 1)),
    ("Coming soon", None), ("Q1 2020", None), ("2/30/2019", None), ("", None), (None, None),
    ("2017年4月24日", None), ("14 Mar 2019", None),
])
def test_release_date_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_release_date(F.col("t"))).collect()[0][0] == expected


def test_validator_case_scores_three_quarters(spark):
    # A made-up raw record: padded name, upper-case type, free but priced, blank developer entries.
    row = game(app_id=12345, name="  Sample Quest  ", type="GAME", is_free=True, price_final=999,
               developers=["  ", "", "Fox Den"], positive_reviews=100, negative_reviews=50, total_reviews=200)
    df = spark.createDataFrame([row], GAME_SCHEMA)
    q = validation.record_quality(df, dt.datetime(2026, 7, 1)).collect()[0]
    assert (q.findings, q.n_info, q.n_warning, q.n_error, q.n_critical) == (4, 1, 2, 1, 0)
    assert q.score == pytest.approx(0.75)
    cleaned = validation.clean_records(df).collect()[0]
    assert cleaned.name == "Sample Quest" and cleaned.type == "game" and cleaned.developers == ["Fox Den"]


def test_findings_for_missing_and_anomalous_values(spark):
    rows = [
        game(app_id=1, name=None, type=None, recommendation_score=150.0, total_reviews=2_000_000,
             release_date_text="1985"),
        game(app_id=2, name="x" * 501, type="game", developers=["A"], publishers=["Ubisoft Paris"],
             genres=["Action"], release_date_text="2031", price_final=25000, short_description="short"),
    ]
    df = spark.createDataFrame(rows, GAME_SCHEMA)
    now = dt.datetime(2026, 7, 1)
    q = {r.app_id: r for r in validation.record_quality(df, now).collect()}
    assert q[1].critical_fields == ["name", "type"]
    anomalies = {(r.app_id, r.field_name, r.severity) for r in validation.findings(df, "anomaly", now).collect()}
    assert (1, "recommendation_score", "ERROR") in anomalies and (1, "reviews", "INFO") in anomalies
    assert (2, "name", "WARNING") in anomalies
    business = {(r.app_id, r.field_name, r.severity, r.original_value)
                for r in validation.findings(df, "business", now).collect()}
    assert (1, "release_date", "WARNING", "1985") in business
    assert (2, "release_date", "WARNING", "2031") in business
    assert (2, "pricing", "WARNING", "250.0") in business
    assert (2, "classification", "INFO", None) in business
