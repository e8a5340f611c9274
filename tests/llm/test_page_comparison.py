"""Pages without an article element: what their host repeats, against a plain count.  The words are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from storelens.llm.html_text import extract_text
from storelens.llm.suffixes import suffix_array


@pytest.mark.parametrize("letters", [1, 2, 50])
def test_suffixes_are_in_order(letters):
    tokens = np.random.default_rng(letters).integers(0, letters, 200)
    assert suffix_array(tokens, 200).tolist() == sorted(range(200), key=lambda i: tokens[i:].tolist())
    assert suffix_array(tokens[:1], 9).tolist() == [0] and suffix_array(tokens[:0], 9).tolist() == []


def plain(pages, run, share):
    """The same by counting every stretch of every different page in one dictionary."""
    def stretches(block):
        words = block.split(" ")
        return [tuple(words[i:i + run]) for i in range(max(1, len(words) - run + 1))]

    out = {}
    for host in {url.split("/")[2] for _, url, _ in pages}:
        own = [page for page in pages if page[1].split("/")[2] == host]
        different = {" ".join(blocks): blocks for _, _, blocks in own}
        counts = Counter(s for blocks in different.values() for s in {s for block in blocks for s in stretches(block)})
        common = {s for s, n in counts.items() if n >= 3 and n >= share * len(different)}
        for page_id, _, blocks in own:
            kept = []
            for block in blocks:
                covered = {i + j for i, s in enumerate(stretches(block)) if s in common for j in range(run)}
                if 2 * len(covered) <= max(run, len(block.split(" "))):
                    kept.append(block)
            out[page_id] = "\n".join(kept)
    return out


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_matches_a_plain_count(spark, batch_rows):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randint(0, 9)) for _ in range(n))
    shared = {host: [text(n) for n in (1, 3, 12, 30)] for host in range(4)}
    pages = []
    for i in range(120):
        host = 0 if i % 3 else rng.randint(1, 3)  # most pages are of one host
        menu = [block for block in shared[host] if rng.random() < 0.6]
        mixed = text(10) + " " + shared[host][3] + " " + text(rng.choice([2, 40]))
        pages.append((i, f"http://h{host}.example/{i}", rng.sample([*menu, text(5), text(25), mixed], len(menu) + 3)))
    pages += [(1000 + i, f"http://h0.example/again/{i}", blocks) for i, (_, _, blocks) in enumerate(pages[:50]) if "//h0." in pages[i][1]]
    rows = spark.createDataFrame([(i, url, "".join(f"<p>{block}</p>" for block in blocks)) for i, url, blocks in pages], "page_id long, url string, html string")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, batch_rows)
    try:
        got = {r.page_id: r.text for r in extract_text(rows, run=8).collect()}
    finally:
        spark.conf.set(key, before)
    expected = plain(pages, 8, 0.5)
    assert got == expected
    assert any(len(expected[i].split("\n")) < len(blocks) for i, _, blocks in pages)
