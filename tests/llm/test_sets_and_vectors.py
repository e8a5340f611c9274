"""Mixing, packing, near-copies and vectors, against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import components, jaccard, mixing, near_vectors, neighbours, packing

DOCS = "doc_id long, text string, source string"


def test_mixture_meets_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("rate", F.lit("kept"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights.where("source is null or source = 'big'"))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert counts["big"] == pytest.approx(5000, rel=0.06) and counts[None] == pytest.approx(15_000, rel=0.06)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_copies_follow_a_poisson_distribution(spark):
    for rate in (0.5, 40.0):
        docs = spark.createDataFrame([(i, "x", "a") for i in range(4000)], DOCS)
        copies = mixing.mix_sources(docs, epochs=rate).groupBy("doc_id").count().toPandas()["count"]
        drawn = np.concatenate([copies, np.zeros(4000 - len(copies))])
        assert drawn.mean() == pytest.approx(rate, rel=0.08) and drawn.var() == pytest.approx(rate, rel=0.12)


def test_packing_covers_every_token_once():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.choice([0, 1, 64, 130, rng.randint(1, 90)]) for _ in range(rng.randint(0, 30))]
        covered = [[] for _ in lengths]
        for pieces in packing.pack(lengths, 64):
            size = sum(n for _, _, n in pieces)
            assert size == 64 or size & (size - 1) == 0
            for item, start, n in pieces:
                covered[item] += range(start, start + n)
        assert [sorted(c) for c in covered] == [list(range(n)) for n in lengths]


@pytest.mark.parametrize("special", [False, True])
def test_pieces_match_the_tokenizer(spark, special):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "It's  a\n\ntest é <|endoftext|>", "a" * 5000, " " * 3000 + "x", "word " * 3000]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, special=special).collect()
    tokenizer = Tokenizer.from_file(path)
    if not special:
        tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)


def _components(ids: list, links: list[tuple[int, int]]) -> list:
    """The least id that each row reaches, by rows linked."""
    parent = list(range(len(ids)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[top(a)] = top(b)
    tops = [top(i) for i in range(len(ids))]
    return [min(ids[j] for j in range(len(ids)) if tops[j] == tops[i]) for i in range(len(ids))]


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_near_copies_against_brute_force(spark):
    rng = random.Random(4)
    texts: list = [None, "", " \t", "one two", "One two", "one two three"]
    for size in (4, 6, 9, 15, 40, 120, 300, 510, 1020):  # sketches get longer with sets of over 512 and 1024
        for _ in range(4):
            base = [f"{rng.choice('abc')}{rng.randint(0, 99)}" for _ in range(size)]
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.choice([0, 1, 1, 2, size // 30, size // 50])):
                    copy[rng.randrange(size)] = rng.choice("xyz")
                copy += (f"end{i}" for i in range(rng.choice([0, 0, size // 50])))
                texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        n = min(4, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], DOCS)
    got = sorted(jaccard.jaccard_components(docs, 4, 85).drop("text_hash").collect())
    assert [tuple(r) for r in got] == list(zip(range(len(texts)), map(len, sets), _components(list(range(len(texts))), links), strict=True))


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text, "a"), (1, text + " end", "b"), (1, text + " end", "b"), (2, None, None), (None, text, "c")], DOCS)
    assert sorted((r.doc_id, r.source) for r in jaccard.drop_near_copies(docs).collect()) == [(1, "b"), (2, None)]
    assert jaccard.drop_near_copies(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_without_unique_ids(spark):
    text, other = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "wv")
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, start + end, "a") for start in (text, other) for end in ("", " end", " close", " end")]
                                     + [(doc_id, "", "a"), (doc_id, None, "a")], DOCS)
        left = [r.text for r in jaccard.drop_near_copies(docs).collect()]
        assert sorted((t or "")[:2] for t in left) == ["", "", "v0", "w0"]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(900, 24))
    rows[300:420] = rows[0] + rng.normal(size=(120, 24)) * 0.15
    rows[420:460] = rows[1] * 2
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf")] * 24]
    data = [(i, row) for i, row in enumerate([*rows.astype("float32").tolist(), *odd])]
    return rows.astype("float32").astype(float), spark.createDataFrame(data, "vec_id long, embedding array<float>"), len(odd)


def test_links_of_vectors_against_brute_force(vectors):
    points, table, odd = vectors
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    got = sorted(near_vectors.near_duplicate_vectors(table).collect())
    found, expected = sum(r.n_links for r in got), int(linked.sum())
    assert 0.98 * expected <= found <= expected
    least = _components(list(range(len(points))), list(zip(*np.nonzero(linked), strict=True)))
    assert [r.component_id for r in got] == [*least, *range(len(points), len(points) + odd)]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_recall_of_neighbours(vectors):
    points, table, _ = vectors
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=400, block_rows=20).collect()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(r.vec_id in np.argsort(-scores[r.query_id], kind="stable")[:20] for r in got)
    assert len(got) == 45 * 20 and hits >= 0.9 * len(got)
    assert all(r.score == pytest.approx(scores[r.query_id, r.vec_id]) for r in got)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
