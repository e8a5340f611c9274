"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

from __future__ import annotations

import random

from storelens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def compared_with_all(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * n else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), form[word] and counts[form[word]]))
    return out


def test_neighbourhood_has_every_edit():
    rng = random.Random(1)
    for _ in range(200):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
        i, letter = rng.randint(0, len(word) - 1), rng.choice("abcdefghà")
        edits = spelling.neighbourhood(word)[1]
        for other in (word, word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:], word[:i] + letter + word[i:], word + letter):
            assert spelling.neighbourhood(other)[0][0] in edits


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): 5 ** rng.randint(0, 6) for _ in range(600)}
    counts |= {"x" * 3000: 10, "x" * 3001: 50, "x" * 2999 + "y": 50}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    result = spelling.spelling_variants(vocabulary)
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(r) for r in result.collect()) == sorted(compared_with_all(counts), key=lambda row: row[0])
    assert spelling.spelling_variants(vocabulary.limit(0)).collect() == []


def test_counts_runs_of_letters(spark):
    texts = ["Straße, straße STRASSE x2y ÉCOLE École1École", None, "", "straße-" * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r.word: r.n for r in spelling.count_words(docs, min_length=5, min_count=1).collect()}
    assert counts == {"straße": 5, "strasse": 1, "École": 3}
