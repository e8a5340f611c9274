"""A quality classifier trained on weak labels.

Several heuristic labellers each reject a document or abstain: too many symbols,
shouting, repeated words, separators instead of sentences, insults.
Expectation-maximisation estimates from their votes over all documents how often each
fires on bad and on good ones.  The resulting probabilities label a bounded sample,
which trains a linear scorer on hashed features.  The scorer then judges every
document.

Texts are read in Python once.  That pass keeps of each document its votes and the few
features that can get a weight, and SQL functions add up the scores.

Votes are counted per pattern, and there are at most ``3 * 2 ** len(LABELLERS)``
patterns.  So the estimation covers every document, and the driver sees only counts.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.shared import columns_of, fresh, sent_if_small, slices, stored
from storelens.sources.catalog import read_table

#: Insults in English, for the labeller that needs no labelled documents.
INSULTS = frozenset("idiot moron scum stupid loser pathetic worthless".split())
#: Shares of a text, and from where on a labeller rejects it.
SHAPES = {"symbols": 0.12, "shouting": 0.4, "repetition": 0.2, "separators": 0.1, "marked_words": 0.3}
LABELLERS = (*SHAPES, "insults", "learned_insults")
FEATURE_BITS = 20
#: Each share becomes one feature for every step that it reaches.
STEPS = 16
WORD = re.compile(r"[^\W\d_]+")
SYMBOLS = re.compile(r"[^\w\s]+")
SEPARATOR = re.compile(r"(?<!\S)[^\w\s](?!\S)")


class Kept(dict):
    """Results of a function of a word, kept for the words that come first."""

    def __init__(self, function: Callable, most: int = 200_000):
        super().__init__()
        self._function, self._most = function, most

    def __missing__(self, word: str):
        result = self._function(word)
        if len(self) < self._most:
            self[word] = result
        return result


def shares(text: str) -> tuple[float, ...]:
    """The shares of ``SHAPES``: of visible characters the first, of words the others."""
    words = text.split()
    n = max(1, len(words))
    runs = list(map(len, SYMBOLS.findall(text)))
    return (sum(runs) / max(1, len(text) - n + 1), sum(map(str.isupper, words)) / n,
            sum(map(operator.eq, words, words[1:])) / n, len(SEPARATOR.findall(text)) / n,
            (len(runs) - runs.count(1)) / n)


def stems(word: str) -> set[str]:
    """Beginnings of four, five and six letters of a word between blanks; a shorter word is its own."""
    return {part[:n] for part in WORD.findall(word) for n in (4, 5, 6)}


def _index(feature: str) -> int:
    return crc32(feature.encode()) & ((1 << FEATURE_BITS) - 1)


def shape_features(found: tuple[float, ...]) -> set[int]:
    return {_index(f"{name} {k}") for name, share in zip(SHAPES, found, strict=True)
            for k in range(1, 1 + math.ceil(share * STEPS))}


def all_features(text: str) -> set[int]:
    """Indices of all hashed features of a text."""
    words = set(text.lower().split())
    return shape_features(shares(text)) | set(map(_index, set().union(*map(stems, words))))


class Reader:
    """Reads of a text which labellers reject it, and which features of a sorted vocabulary it has, by position."""

    def __init__(self, insults: frozenset[int], vocabulary: list[int]):
        self._insults, self._position = insults, {index: i for i, index in enumerate(vocabulary)}
        self._known = Kept(self._word)

    def _word(self, word: str) -> frozenset[int]:
        """The word's features, and as a negative number the labellers that know it as an insult."""
        found = set(map(_index, stems(word)))
        bits = (any(part in INSULTS for part in WORD.findall(word)) + 2 * (not self._insults.isdisjoint(found))) << len(SHAPES)
        return frozenset({self._position[i] for i in found & self._position.keys()} | ({-bits} if bits else set()))

    def __call__(self, text: str) -> tuple[int, list[int]]:
        look = shares(text)
        found = set().union(*filter(None, map(self._known.__getitem__, set(text.lower().split()))))
        fired = [1 << i for i, (share, limit) in enumerate(zip(look, SHAPES.values(), strict=True)) if share > limit]
        votes = reduce(operator.or_, (-i for i in found if i < 0), sum(fired))
        return votes, sorted({i for i in found if i >= 0} | {self._position[i] for i in shape_features(look)})


def telling(hits: np.ndarray, seen: np.ndarray, share: float) -> np.ndarray:
    """Which features mark bad documents by more than chance.

    Of the ``seen`` documents with a feature, ``hits`` are bad, while ``share`` of all are.
    The bound on the likelihood ratio leaves about one false feature in twenty samples.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (np.nan_to_num(hits * np.log(hits / (seen * share)))
                 + np.nan_to_num((seen - hits) * np.log((seen - hits) / (seen * (1 - share)))))
    return (hits > seen * share) & (ratio > math.log(len(seen) + 1) + 3)


def telling_features(rows: list[np.ndarray], bad: np.ndarray, least_share: float = 0.0) -> frozenset[int]:
    """The telling features of documents, given as arrays of indices, that are bad in at least this share of theirs."""
    if not rows or bad.all() or not bad.any():
        return frozenset()
    document = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    used, flat = np.unique(np.concatenate(rows), return_inverse=True)
    hits, seen = np.bincount(flat, bad[document]), np.bincount(flat).astype(float)
    return frozenset(used[telling(hits, seen, float(bad.mean())) & (hits >= least_share * seen)].tolist())


def estimate(patterns: dict[tuple[int, bool | None], int], rounds: int = 30) -> dict[tuple[int, bool | None], float]:
    """Probability that a document is bad, for each pair of a vote pattern and a known label (or None).

    Given the truth, rejections count as independent.  A labeller that abstains says nothing,
    as each looks for one kind of fault; only the silence of all is evidence.  Documents of
    known label keep it and set the first rates; without any, a rejection is first believed
    to be mostly right, and documents that nobody rejects count as good.  The others weigh as
    much as the known ones together, at most.
    """
    if not patterns:
        return {}
    keys = list(patterns)
    count = np.array([patterns[k] for k in keys], dtype=float)
    fired = np.array([[k[0] >> i & 1 for i in range(len(LABELLERS))] + [not k[0]] for k in keys], dtype=float)
    known = np.array([k[1] is not None for k in keys], dtype=bool)
    chance = np.where(known, [float(bool(k[1])) for k in keys], np.where(fired[:, -1] == 0, 0.9, 0.02))
    fixed = known if known.any() else fired[:, -1] == 1
    most = min(1.0, count[known].sum() / max(1.0, count[~known].sum())) if known.any() else 1.0
    for i in range(rounds):
        weight = count * np.where(known, 1.0, most if i or not known.any() else 0.0)
        bad, good = weight * chance, weight * (1 - chance)
        prior = (bad.sum() + 1) / (weight.sum() + 2)
        rate_bad, rate_good = (bad @ fired + 1) / (bad.sum() + 10), (good @ fired + 0.1) / (good.sum() + 10)
        odds = math.log(prior / (1 - prior)) + fired @ np.log(rate_bad / rate_good)
        chance = np.where(fixed, chance, 1 / (1 + np.exp(-np.clip(odds, -40, 40))))
    return dict(zip(keys, chance.tolist(), strict=True))


def train(rows: list[list[int]], chance: np.ndarray, size: int, rounds: int = 500) -> tuple[list[float], float]:
    """Weights by feature, and the bias, of a logistic scorer.

    ``rows`` has the features of each document, out of ``size``, and ``chance`` its probability of being bad.
    """
    if not rows:
        return [0.0] * size, -1.0
    document = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    flat = np.array([i for row in rows for i in row], dtype=np.int64)
    weights, bias = np.zeros(size), 0.0
    speed, bias_speed = np.full(size, 1e-8), 1e-8  # sums of squared gradients: each weight has its own pace
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(document, weights[flat], len(rows)) + bias, -40, 40))) - chance
        slope = np.bincount(flat, error[document], size) / len(rows) + 1e-5 * weights
        speed += slope ** 2
        bias_speed += error.mean() ** 2
        weights -= 0.5 * slope / np.sqrt(speed)
        bias -= 0.5 * error.mean() / math.sqrt(bias_speed)
    return weights.tolist(), float(bias)


def known_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled document: ``doc_id``, ``bad``, ``toxic``.  Of several labels the worst counts."""
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    low = F.coalesce(F.col("quality") == 0, F.lit(False))
    return (labels.where("doc_id is not null and (quality is not null or toxic is not null)")
            .groupBy("doc_id").agg(F.max(toxic | low).alias("bad"), F.max(toxic).alias("toxic")))


def _sampled_features(docs: DataFrame, known: DataFrame, sample_rows: int) -> pa.Table:
    """Features of a fixed sample of the labelled documents, or of all if none is labelled."""
    labelled = docs.select("doc_id").join(known, "doc_id")
    if labelled.isEmpty():
        labelled = docs.where("doc_id is not null").select("doc_id", F.lit(None).cast("boolean").alias("bad"), F.lit(False).alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, bad, toxic = columns_of(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(all_features(text or "")) for text in texts], pa.list_(pa.int32())),
                 pa.array(bad, pa.bool_()), pa.array(toxic, pa.bool_())], names=["features", "bad", "toxic"])

    return (docs.join(F.broadcast(chosen), "doc_id").select("text", "bad", "toxic")
            .mapInArrow(read, "features array<int>, bad boolean, toxic boolean").toArrow())


def _vocabulary(sample: pa.Table) -> tuple[frozenset[int], list[int]]:
    """Features that mark insults, and all features that the scorer may weigh."""
    rows = [np.array(x, dtype=np.int64) for x in sample["features"].to_pylist()]
    bad, toxic = (np.array(sample[c].fill_null(False).to_pylist(), dtype=bool) for c in ("bad", "toxic"))
    fair = np.flatnonzero(toxic | ~bad)  # faulty documents that aren't toxic say nothing about insults
    insults = telling_features([rows[i] for i in fair], toxic[fair], 0.95)
    shapes = {_index(f"{name} {k}") for name in SHAPES for k in range(1, STEPS + 1)}
    named = {_index(stem) for word in INSULTS for stem in stems(word)}
    return insults, sorted(telling_features(rows, bad) | insults | shapes | named)


def classify(docs: DataFrame, labels: DataFrame | None = None, carry_text: bool = True, sample_rows: int = 8000) -> DataFrame:
    """Add ``bad_score``, the log odds that a document is bad, and ``rejected`` where they are above 0.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, and ``text`` does unless
    ``carry_text`` is false.  ``labels`` (``doc_id``, ``quality`` 0 or 1, ``toxic`` 0 or 1) may cover
    some documents.  If the name of an added column is taken, it ends in an underscore.  The scorer is fitted on at most ``sample_rows`` documents, and so is its
    vocabulary, on labelled ones if there are any.  A null or empty text has no fault.
    """
    spark = docs.sparkSession
    score, rejected = fresh("bad_score", docs.columns), fresh("rejected", docs.columns)
    known = known_labels(labels) if labels is not None else spark.createDataFrame([], "doc_id long, bad boolean, toxic boolean")
    known = stored(known, "quality-labels")
    insults, vocabulary = _vocabulary(_sampled_features(docs.select("doc_id", "text"), known, sample_rows))
    text_at = docs.columns.index("text")
    carried = [i for i, column in enumerate(docs.columns) if carry_text or i != text_at]
    votes, found = fresh("votes", docs.columns), fresh("features", docs.columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(insults, vocabulary)
        for batch in slices(batches):
            results = [reader(text or "") for text in batch.column(text_at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in carried), pa.array([v for v, _ in results], pa.int32()),
                 pa.array([f for _, f in results], pa.list_(pa.int32()))],
                names=[*(batch.schema.names[i] for i in carried), votes, found])

    kinds = T.StructType([*(docs.schema[i] for i in carried), T.StructField(votes, T.IntegerType()),
                          T.StructField(found, T.ArrayType(T.IntegerType()))])
    read_docs = stored(docs.mapInArrow(read, kinds), "quality-features")
    labelled = read_docs.select("doc_id", F.col(votes).alias("v"), F.col(found).alias("f")).join(known, "doc_id", "left")
    patterns = {(row.v, row.bad): row.n for row in labelled.groupBy("v", "bad").agg(F.count(F.lit(1)).alias("n")).collect()}
    chance = estimate(patterns)
    sample = labelled.orderBy(F.xxhash64("doc_id", F.lit(1)), "f").limit(sample_rows).select("v", "bad", "f").collect()
    weights, bias = train([row.f for row in sample], np.array([chance[row.v, row.bad] for row in sample]), len(vocabulary))
    weighed = F.aggregate(found, F.lit(bias), lambda total, i: total + F.get(F.lit(weights), i))
    return read_docs.withColumn(score, weighed).withColumn(rejected, F.col(score) > 0).drop(votes, found)


def keep_good(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, unchanged.

    Only ids and hashes of texts are stored with the verdicts, so no text is written twice.
    """
    bad_id, bad_hash = fresh("bad_id", docs.columns), fresh("bad_hash", docs.columns)
    keys = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rejected = stored(classify(keys, labels, carry_text=False).where("rejected").select(
        F.col("doc_id").alias(bad_id), F.col("text_hash").alias(bad_hash)).distinct(), "quality-rejected")
    return docs.join(sent_if_small(rejected), F.col("doc_id").eqNullSafe(F.col(bad_id))
                     & F.xxhash64("text").eqNullSafe(F.col(bad_hash)), "left_anti")


def classify_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that the classifier keeps, with their scores."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    scored = classify(docs, read_table(spark, root, "labels"), carry_text=False)
    return scored.where("not rejected").select("doc_id", "lang", "source", "bad_score")
