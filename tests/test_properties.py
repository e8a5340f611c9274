"""Properties of the jobs: idempotent merges, stable ids, partition independence, brute-force checks."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import frames, ingest, market, star
from storelens.plans import collection
from storelens.sources import landed, tables
from storelens.sources.catalog import GAMES_COLUMNS, read_table
from storelens.streaming.requests import quota_audit
from storelens.operators.dashboard import review_quantiles_approx

NOW = dt.datetime(2026, 7, 1)


def _sorted(df):
    return sorted(df.collect(), key=repr)


def _rounded(df, digits: int = 9):
    """Rows with floats rounded: sums of doubles may differ in the last bits with the partitioning."""
    def r(v):
        return float(f"{v:.{digits}g}") if isinstance(v, float) else v
    return sorted((tuple(r(v) for v in row) for row in df.collect()), key=repr)


def test_upsert_twice_equals_once(spark, data_root):
    root = f"{data_root}/odd"
    catalog = read_table(spark, root, "store_games")
    details = landed.parse_app_details(read_table(spark, root, "detail_responses"), dedupe=False)
    reviews = landed.parse_reviews(read_table(spark, root, "review_responses"), dedupe=False)
    batch = ingest.flatten_records(details, reviews)
    once = ingest.upsert_games(catalog, batch, NOW)
    twice = ingest.upsert_games(once, batch, NOW)
    assert _sorted(once) == _sorted(twice)
    assert once.count() == once.select("app_id").distinct().count()


def test_insert_if_absent_is_idempotent_and_keeps_rows(spark, data_root):
    root = f"{data_root}/odd"
    catalog = read_table(spark, root, "store_games")
    details = landed.parse_app_details(read_table(spark, root, "detail_responses"), dedupe=False)
    reviews = landed.parse_reviews(read_table(spark, root, "review_responses"), dedupe=False)
    batch = ingest.flatten_records(details, reviews, earliest=True)
    once = ingest.insert_if_absent(catalog, batch, NOW)
    assert _sorted(once) == _sorted(ingest.insert_if_absent(once, batch, NOW))
    kept = once.join(catalog.select("app_id"), "app_id", "left_semi")
    assert _sorted(kept.select(*GAMES_COLUMNS)) == _sorted(catalog.select(*GAMES_COLUMNS))


def test_shares_sum_to_one_hundred(spark, data_root):
    games = read_table(spark, f"{data_root}/sf0.01", "store_games").where("type = 'game'")
    crosstab = market.tier_crosstab(games).groupBy("is_indie").agg(F.sum("pct").alias("s")).collect()
    assert all(r.s == pytest.approx(100.0) for r in crosstab)
    shares = market.tier_shares(games).agg(F.sum("pct")).collect()[0][0]
    assert abs(shares - 100.0) <= 0.5


def test_results_do_not_depend_on_partitioning(spark, data_root):
    games = read_table(spark, f"{data_root}/sf0.01", "store_games").where("type = 'game'")
    for job in (market.genre_summary, market.developer_ecosystem, market.genre_trends, market.market_overview):
        assert _rounded(job(games.coalesce(1))) == _rounded(job(games.repartition(7)))


def test_dense_ranks_match_a_sort(spark):
    rnd = random.Random(7)
    names = [(g, "".join(rnd.choice("abcXYZé ") for _ in range(rnd.randint(1, 6))))
             for g in ("genres", "developers") for _ in range(300)]
    df = spark.createDataFrame(list(set(names)), "dimension string, name string")
    got = {(r.dimension, r.name): r.rank for r in star.dense_ranks(df, "dimension", "name", partitions=5).collect()}
    for dim in ("genres", "developers"):
        ordered = sorted((n for d, n in set(names) if d == dim), key=lambda s: s.encode("utf-8"))
        assert [got[(dim, n)] for n in ordered] == list(range(1, len(ordered) + 1))


def test_exact_quantiles_match_sorted_values(spark):
    rnd = random.Random(3)
    values = {"many": [rnd.random() for _ in range(501)], "few": [rnd.choice([1.0, 2.0, 5.0]) for _ in range(400)],
              "one": [7.0], None: [1.0, 4.0]}
    rows = [(group, v) for group, of in values.items() for v in of] + [("many", None), ("none", None)]
    df = spark.createDataFrame(rows, "kind string, n double")
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.kind: r.quantiles for r in frames.exact_quantiles(df, "kind", "n", shares).collect()}
    assert got.keys() == values.keys()
    for group, of in values.items():
        assert got[group] == pytest.approx(np.quantile(of, shares).tolist())
    assert frames.exact_quantiles(df.limit(0), "kind", "n", shares).count() == 0


def _brute_quota(rows, limit, window_s):
    out = {}
    for rid, client, ts, ok in rows:
        prior = [t for r2, c2, t, ok2 in rows
                 if c2 == client and ok2 and ts - dt.timedelta(seconds=window_s) < t
                 and (t < ts or (t == ts and r2 < rid))]
        over = len(prior) + 1 > limit
        wait = ((min(prior) + dt.timedelta(seconds=window_s)) - ts).total_seconds() if over else 0.0
        out[rid] = (len(prior), over, wait)
    return out


def test_quota_audit_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 3, 1, 12, 0, 0)
    rows = []
    for rid in range(400):
        client = rnd.choice(["hot", "hot", "hot", "cold", "warm"])
        ts = base + dt.timedelta(seconds=rnd.randint(0, 1500), microseconds=rnd.choice([0, 0, 250000]))
        rows.append((rid, client, ts, rnd.random() < 0.8))
    rows.append(rows[10])  # the same request logged twice
    df = spark.createDataFrame(rows, "request_id bigint, client_id string, ts timestamp_ntz, success boolean")
    got = {r.request_id: (r.prior, r.over_limit, r.wait_seconds) for r in quota_audit(df, limit=5, window_s=300).collect()}
    expected = _brute_quota(rows[:-1], 5, 300)
    assert got.keys() == expected.keys()
    for rid, (prior, over, wait) in expected.items():
        assert got[rid][0] == prior and got[rid][1] == over and got[rid][2] == pytest.approx(wait)


def test_approximate_quantiles_are_within_rank_error(spark, data_root):
    games = read_table(spark, f"{data_root}/sf0.01", "store_games").where("type = 'game'")
    res = {r.measure: r for r in review_quantiles_approx(games).collect()}
    values = sorted(r[0] for r in games.select(
        (F.col("positive_reviews") + F.col("negative_reviews")).alias("v")).where("v IS NOT NULL").collect())
    n = len(values)
    assert res["reviews"].n == n
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
        v = getattr(res["reviews"], name)
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_candidates_is_reproducible(spark, data_root):
    root = f"{data_root}/sf0.01"
    screened = ingest.screen_candidates(landed.parse_app_list(read_table(spark, root, "app_list_pages")))
    a = _sorted(ingest.sample_candidates(screened, [1, 2, 3], 50, seed=9))
    b = _sorted(ingest.sample_candidates(screened, [1, 2, 3], 50, seed=9))
    assert a == b and len(a) == 50
    pool = ingest.sample_candidates(screened, [1, 2, 3], 10**9, seed=9)
    ids = {r.appid for r in pool.collect()}
    assert {1, 2, 3} <= ids
    assert len(ids) == pool.count()


def test_collection_pass_is_idempotent(spark, data_root, scratch_dir):
    root = f"{data_root}/odd"

    def read(name):
        return read_table(spark, root, name)

    first = collection.collect_indie_catalog(read("store_games"), read("detail_responses"), read("review_responses"),
                                             read("tried_ids"), read("review_history"), NOW, scratch_dir)
    tried = tables.read_log(spark, scratch_dir, "tried_ids", group=collection.COLLECTION).unionByName(read("tried_ids").select(
        "app_id", "batch_id", "tried_at", "outcome"))
    again = os.path.join(scratch_dir, "again")
    second = collection.collect_indie_catalog(first, read("detail_responses"), read("review_responses"), tried,
                                              read("review_history"), NOW, again)
    assert _sorted(first) == _sorted(second)


def _brute_histogram(values, bins, log):
    import math
    vals = [(s, math.log10(1 + v) if log else v) for s, v in values if v is not None and (not log or v >= 0)]
    lo, hi = min(v for _, v in vals), max(v for _, v in vals)
    out = {}
    for s, v in vals:
        b = 1 if hi == lo else min(int(math.floor((v - lo) / (hi - lo) * bins)) + 1, bins)
        out[(s, b)] = out.get((s, b), 0) + 1
    return lo, hi, out


@pytest.mark.parametrize("log", [False, True])
def test_histogram_segments_share_edges(spark, log):
    from storelens.operators.dashboard import histogram
    rows = [(True, 0.0), (False, 4.99), (False, 19.99), (False, None), (True, 0.0), (False, -1.0), (False, 59.99),
            (None, 9.99), (False, 59.99)]
    df = spark.createDataFrame(rows, "is_free boolean, price_usd double")
    got = histogram(df, "price_usd", bins=4, segment="is_free", log=log).collect()
    seg = {True: "true", False: "false", None: "null"}
    lo, hi, expected = _brute_histogram([(seg[f], v) for f, v in rows], 4, log)
    segments = {s for s, _ in expected}
    assert len(got) == 4 * len(segments)
    for r in got:
        assert r["count"] == expected.get((r.segment, r.bin), 0)
        assert r.lower == pytest.approx(lo + (r.bin - 1) * (hi - lo) / 4)
    per_segment = {}
    for r in got:
        per_segment[r.segment] = per_segment.get(r.segment, 0) + r["count"]
    assert per_segment == {s: sum(n for (t, _), n in expected.items() if t == s) for s in segments}


@pytest.mark.parametrize("params", [
    dict(indie_only=False, pricing="paid", lo=5.0, hi=15.0),
    dict(indie_only=True, pricing="free"),
    dict(pricing="all", lo=0.0, hi=10.0, genres=["Action", "Puzzle"]),
    dict(year_lo=2018, year_hi=2020),
])
def test_filter_games_matches_brute_force(spark, data_root, params):
    from storelens.operators import labels
    games = read_table(spark, f"{data_root}/odd", "store_games").where("type = 'game'")
    frame = labels.filter_frame(games)
    got = {r.app_id for r in labels.filter_games(frame, **params).collect()}
    expected = set()
    for r in frame.collect():
        ok = True
        if params.get("indie_only"):
            ok &= bool(r.is_indie)
        if params.get("pricing") == "paid":
            ok &= r.is_free is False
        if params.get("pricing") == "free":
            ok &= r.is_free is True
        if "lo" in params or "hi" in params:
            lo, hi = params.get("lo"), params.get("hi")
            in_range = r.price_usd is not None and (lo is None or r.price_usd >= lo) and (hi is None or r.price_usd <= hi)
            ok &= in_range or (r.is_free is True and lo == 0.0)
        if "genres" in params:
            ok &= r.primary_genre in params["genres"]
        if "year_lo" in params:
            ok &= r.year is not None and params["year_lo"] <= r.year <= params["year_hi"]
        if ok:
            expected.add(r.app_id)
    assert got == expected


def test_upsert_refreshes_only_listed_columns(spark):
    from tests.test_rules import GAME_SCHEMA, game
    # Made-up catalog rows and a landed batch for the test.
    stored = spark.createDataFrame([
        game(app_id=1, name="Old Name", short_description="old", price_final=999, genres=["Indie"],
             positive_reviews=10, negative_reviews=1, total_reviews=11, recommendation_score=80.0,
             created_at=dt.datetime(2025, 1, 1), updated_at=dt.datetime(2025, 1, 1)),
        game(app_id=2, name="Untouched", price_final=500, created_at=dt.datetime(2025, 1, 2),
             updated_at=dt.datetime(2025, 1, 2)),
    ], GAME_SCHEMA)
    batch = spark.createDataFrame([
        game(app_id=1, name="New Name", short_description=None, price_final=1999, genres=["Action"],
             positive_reviews=None, negative_reviews=5, total_reviews=5),
        game(app_id=3, name="Brand New", price_final=0, genres=["Indie"]),
    ], GAME_SCHEMA).drop("recommendation_score", "created_at", "updated_at")
    got = {r.app_id: r for r in ingest.upsert_games(stored, batch, NOW).collect()}
    one = got[1]
    assert (one.name, one.short_description, one.positive_reviews, one.negative_reviews, one.total_reviews) == \
        ("New Name", None, None, 5, 5)
    assert (one.price_final, one.genres, one.recommendation_score) == (999, ["Indie"], 80.0)
    assert one.created_at == dt.datetime(2025, 1, 1) and one.updated_at == NOW
    assert got[2].updated_at == dt.datetime(2025, 1, 2) and got[2].name == "Untouched"
    assert got[3].created_at == NOW and got[3].recommendation_score is None and got[3].name == "Brand New"


def test_running_totals_cross_buckets(spark):
    rows = [(k, k % 5, (k * 7) % 3) for k in range(1, 60, 2)]
    df = spark.createDataFrame(rows, "batch_id bigint, processed bigint, collected bigint")
    got = {r.batch_id: (r.cum_processed, r.cum_collected)
           for r in ingest.running_totals(df, "batch_id", ["processed", "collected"], bucket=4).collect()}
    cp = cc = 0
    for k, p, c in rows:
        cp, cc = cp + p, cc + c
        assert got[k] == (cp, cc)
