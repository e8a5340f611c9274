"""Repeated passages against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from storelens.llm import substrings
from storelens.llm.words import Words


def plain_search(docs, window):
    """Per row: whether each word lies in a run of ``window`` words that a document with a smaller id has."""
    words = [(text or "").encode().split() for _, text in docs]
    first = {}
    for (doc_id, _), own in zip(docs, words):
        for i in range(len(own) - window + 1 if doc_id is not None else 0):
            run = tuple(own[i:i + window])
            first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for (doc_id, _), own in zip(docs, words):
        gone = [False] * len(own)
        for i in range(len(own) - window + 1 if doc_id is not None else 0):
            if first[tuple(own[i:i + window])] < doc_id:
                gone[i:i + window] = [True] * window
        out.append((own, gone))
    return out


def test_equal_runs_have_equal_numbers():
    texts = [" a  b\tc", None, "", "x a b c d", "b c a b c", "\n", "é b c"]
    words = Words(pa.array(["skipped", *texts]).slice(1))
    assert np.diff(words.bounds).tolist() == [3, 0, 0, 4, 5, 0, 3]
    plain = [w for text in texts for w in (text or "").encode().split()]
    assert len(set(words.hashes.tolist())) == len(set(plain))
    pairs = words.runs(np.array([1, 7, 10, 13]), 2)  # "b c", "b c", "b c", "b c"
    assert len(set(pairs.tolist())) == 1 and words.runs(np.array([0]), 2)[0] != pairs[0]


@pytest.mark.parametrize("share", [0.01, 1e-5])
def test_removes_what_a_plain_search_finds(spark, monkeypatch, share):
    monkeypatch.setattr(substrings, "FREQUENT_SHARE", share)
    rng = random.Random(5)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 30))] for _ in range(6)]
    docs = []
    for i in range(150):
        words = []
        while len(words) < rng.choice([0, 10, 60]):
            words += rng.choice(passages) if rng.random() < 0.5 else [rng.choice("abcdefgh") + str(rng.randint(0, 3))]
        docs.append((rng.randint(0, 120) if i % 20 else None, rng.choice([" ", "\n  "]).join(words)))
    docs += [(3, None), (4, ""), *docs[:15], (900, "same " * 500), (901, "same " * 40)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "1 as version", "'kept' as N_WORDS")
    result = substrings.drop_repeated_passages(table, 7)
    assert result.columns == ["doc_id", "text", "version", "N_WORDS", "n_words_", "n_removed", "factors"]
    expected = []
    for (doc_id, text), (words, gone) in zip(docs, plain_search(docs, 7)):
        kept = None if text is None else b" ".join(w for w, g in zip(words, gone) if not g).decode()
        expected.append((doc_id, kept, len(words), sum(gone)))
    rows = result.collect()
    assert sorted(((r.doc_id, r.text, r.n_words_, r.n_removed) for r in rows), key=repr) == sorted(expected, key=repr)
    for r in rows:
        assert all(f.source_id < r.doc_id and f.length >= 7 for f in r.factors)
        covered = {i for f in r.factors for i in range(f.start, f.start + f.length)}
        assert len(covered) == r.n_removed


def test_empty_table(spark):
    assert substrings.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
