"""Grouping spelling variants: rare words one edit away from a much more frequent one.

Each letter is reduced to one of a few symbols.  If two words are one edit apart, so are their reduced
forms, or they are equal.  As there are few symbols, all reduced words within one edit of a word can
be written down: its neighbourhood.  It is joined to the reduced vocabulary, and the pairs found are
verified on the words themselves.  No word is compared with all others, and the neighbourhood is known
by hashes, so a very long word takes little room.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.shared import slices, stored
from storelens.llm.words import BACK, BASE, mixed, powers

#: A run of Latin letters.  The range has the accented ones, and the signs for times and divided by.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Symbols that letters are reduced to.  More make longer neighbourhoods, fewer let more unlike words meet.
SYMBOLS = 8


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """The words of all texts (``text``) with how often they occur: ``word``, ``n``.

    Words are runs of Latin letters with A-Z in lower case, of at least ``min_length`` letters.
    Null texts have none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                raw.update(LETTERS.findall(text or ""))
            words: Counter[str] = Counter()
            for word, n in raw.items():
                if len(word) >= min_length:
                    words[word.encode().lower().decode()] += n  # of bytes, this touches A-Z alone
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _reduced(word: str, symbols: int) -> np.ndarray:
    """The symbols of a word's letters, from 1."""
    return np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(symbols) + np.uint64(1)


def neighbourhood(word: str, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced word, and of all reduced words within one edit of it, itself included.

    A reduced word is a number with its symbols as digits, modulo 2 to the 64th.  Every edit
    keeps the digits before it and moves those behind it by one place at most.
    """
    letters = _reduced(word, symbols)
    n = len(letters)
    places = powers(BASE, n + 1)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * places[:n])])
    behind = before[n] - before
    any_symbol = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    deleted = before[:n] + behind[1:] * BACK
    replaced = before[:n] + behind[1:] + any_symbol * places[:n]
    inserted = before + behind * BASE + any_symbol * places[:n + 1]
    return mixed(before[n:]), np.unique(mixed(np.concatenate([deleted, replaced.ravel(), inserted.ravel()])))


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``vocabulary`` has distinct words with ``n``; the result has ``word``, ``n``, ``near`` and ``near_n``.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 16):
            keys = [neighbourhood(word, symbols) for word in batch.column(0).to_pylist()]
            offsets = np.cumsum([0, *(len(edits) for _, edits in keys)], dtype=np.int32)
            edits = np.concatenate([edits for _, edits in keys]) if keys else np.empty(0, np.uint64)
            own = np.concatenate([key for key, _ in keys]) if keys else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own.view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(edits.view(np.int64)))],
                names=["word", "n", "reduced", "edits"])

    keyed = vocabulary.select("word", "n").mapInArrow(hashed, "word string, n long, reduced long, edits array<long>")
    around = keyed.select("word", "n", F.explode("edits").alias("reduced"))
    others = keyed.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Lengths differ by one at most, which is cheaper to tell than the distance.
    return around.join(others, "reduced").where(
        (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)).drop("reduced")


def spelling_variants(vocabulary: DataFrame, times: int = 5, symbols: int = SYMBOLS) -> DataFrame:
    """Each word of a vocabulary (distinct ``word``, ``n``) with the spelling that it is a variant of.

    ``form`` is the most frequent word one edit away, the first in code-point order among equals, if it is at
    least ``times`` as frequent as the word itself, else null.  ``root`` follows the forms to the last one, and
    is the word itself without a form.  ``n_near`` counts the words one edit away, and ``form_n`` is how
    often the form occurs.  An empty vocabulary gives no rows.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = near_words(vocabulary, symbols).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_variant = -F.col("best.rank") >= F.col("n") * times
    near = stored(best.select("word", "n_near", F.when(is_variant, F.col("best.near")).alias("form"),
                              F.when(is_variant, -F.col("best.rank")).alias("form_n")), "near-words")
    # A form is more frequent than its variants, so the steps end; each round doubles how far a word has gone.
    steps = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return vocabulary.join(near, "word", "left").join(steps.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
