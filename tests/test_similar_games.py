"""Similar games against a comparison of all pairs, on made-up catalogs with very common tags and many ties."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from storelens.operators import similar
from storelens.operators.similar import similar_games

GAMES = "app_id long, total_reviews long, genres array<string>, categories array<string>"


def compared_with_all(rows, k):
    tags = {r[0]: {("g", t) for t in r[2] or [] if t} | {("c", t) for t in r[3] or [] if t} for r in rows}
    reviews = {r[0]: r[1] for r in rows}
    out = []
    for game, own in tags.items():
        near = [(-len(own & other) / len(own | other), reviews[i] is None, -(reviews[i] or 0), i)
                for i, other in tags.items() if i != game and own & other]
        out += [(game, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(near)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("vocabulary,most", [(6, 4), (12, 9), (200, 14)])
def test_matches_a_comparison_of_all_pairs(spark, vocabulary, most):
    rng = random.Random(vocabulary)
    names = [f"t{i}" for i in range(vocabulary)] + ["", None]
    rows = []
    for i in range(250):
        genres = [rng.choice(names) for _ in range(rng.randint(0, most // 2))] + ["Everywhere"] * (rng.random() < 0.95)
        categories = [names[int(rng.random() ** 3 * len(names))] for _ in range(rng.randint(0, most - most // 2))]
        rows.append((i, rng.choice([None, 0, 5, 5, 900]), rng.choice([genres, genres, genres + genres]), categories or None))
    rows += [(900, 1, None, None), (901, None, ["Alone"], []), (902, 3, ["Everywhere"], ["Everywhere"])]
    for k in (1, 10):
        got = similar_games(spark.createDataFrame(rows, GAMES), k).collect()
        assert sorted(map(tuple, got)) == compared_with_all(rows, k)


def test_no_games(spark):
    assert similar_games(spark.createDataFrame([], GAMES)).collect() == []


def test_a_dense_catalog_needs_no_search_by_common_tags(spark, monkeypatch):
    tag_sets = [list(tags) for n in range(1, 9) for tags in combinations("abcdefgh", n)]
    rows = [(i, i % 7, tags, None) for i, tags in enumerate(tag_sets * 2)]
    search, compared = similar._search, []

    def counted(*args):
        found = search(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(similar, "_search", counted)
    got = similar_games(spark.createDataFrame(rows, GAMES)).collect()
    assert compared == [0]
    assert sorted(map(tuple, got)) == compared_with_all(rows, 10)
