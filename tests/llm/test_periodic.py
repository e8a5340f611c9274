"""Runs of repeated words against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from storelens.llm import periodic
from storelens.llm.words import Words


def plain_runs(words, least):
    """Every longest stretch with a period, tried for each period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghijk") for _ in range(rng.randint(1, 15))]
        words += (part * 6)[:rng.randint(1, 5 * len(part))]
    return words


def test_finds_all_runs():
    rng = random.Random(3)
    for least in (2, 5, 12):
        texts = [repetitive(rng) for _ in range(400)]
        found = periodic.text_runs(Words(pa.array([" ".join(words) for words in texts])), least)
        assert found == [plain_runs(words, least) for words in texts]
        assert sum(map(len, found)) > 100


def test_long_periodic_text_is_one_run():
    words = [f"w{i}" for i in range(997)] * 30
    assert periodic.text_runs(Words(pa.array([" ".join(words)])), 12) == [[(0, len(words), 997)]]


def test_collapsed_documents(spark):
    rng = random.Random(4)
    docs = [(i % 40, " \n".join(repetitive(rng))) for i in range(80)] + [(None, None), (7, ""), (8, " "), (9, "é x " * 12)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("text as text", "doc_id", "'x' as RUNS")
    result = periodic.collapse_runs(table)
    assert result.columns == ["text", "doc_id", "RUNS", "runs_"]
    expected = []
    for doc_id, text in docs:
        words = (text or "").encode().split()
        runs = plain_runs(words, 12)
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        expected.append((doc_id, None if text is None else b" ".join(w for w, k in zip(words, kept) if k).decode(), runs))
    assert sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs_]) for r in result.collect()), key=repr) == sorted(expected, key=repr)
    assert periodic.collapse_runs(table.limit(0)).collect() == []


def test_longest_run_comes_first_of_ties(spark):
    text = " ".join(["a"] * 12 + ["x"] + ["b", "c"] * 10 + ["y"] + ["d"] * 20)
    row = periodic.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 13, 20, 2, 10_000) and row[1][1:6] == (0, None, None, None, None)
