"""Removing passages that an earlier document has, by factoring every document against all others.

A document is cut into factors: stretches that an earlier document has word by word, and
what is left between them.  Factors of at least ``window`` words are duplicates.

The reference is the whole table.  It is indexed in blocks by content.  Every run of
``window`` words picks one of its shorter runs, the seed, by hash, so equal runs pick the
same seed and meet in the same block of the index.  Neighbouring runs mostly share their
seed, which makes one stretch of all of them.

1. Seeds that occur once in the table end here, with all runs around them.
2. Stretches are looked up whole: what an earlier document has is a piece of a factor.
3. What remains are the boundaries of factors and the first occurrences.  There each run of
   ``window`` words is looked up on its own.  The first document with a run is never
   settled in step 2, so no earlier occurrence is missed.

Pieces with a common source are joined to factors.  Stretches and runs are known by 64-bit
hashes.  Frequent ones are combined before any shuffle and sent to every task, so that none has
to take in a passage that every document repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shared import fresh, sent_if_small, slices, stored
from storelens.llm.words import Words
from storelens.sources.catalog import read_table

#: Words of a seed.
SEED = 5
#: A key with more than this part of all rows counts as frequent, so there are at most as many such keys.
FREQUENT_SHARE = 1e-5
_SPANS = "array<struct<start: int, length: int, source_id: long>>"
_FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source_id", pa.int64())]))


def stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of all runs of ``window`` words that pick the same seed: first place, number of runs, the seed's hash."""
    seed = min(SEED, window)
    starts = words.full_runs(window)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    seeds = words.runs(np.arange(len(words.hashes) - seed + 1), seed)
    picked, least = starts.copy(), seeds[starts]
    for i in range(1, window - seed + 1):
        other = seeds[starts + i]
        smaller = other < least
        picked[smaller] = starts[smaller] + i
        least = np.minimum(least, other)
    first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
    return starts[first], np.diff(np.append(first, len(starts))), seeds[picked[first]]


def _table(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], names=list(columns))


def _owner(words: Words, places: np.ndarray) -> np.ndarray:
    """The number of the text that each place lies in."""
    return np.searchsorted(words.bounds, places, "right") - 1


def looked_up(rows: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with the column ``value`` of a stored table that has one row per key; null without one.

    The table's ``n`` says how many rows have the key.  Frequent keys are sent to every task, and only
    rows with others are shuffled by key.
    """
    is_frequent = F.col("n") > (table.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE
    found = rows.join(F.broadcast(table.where(is_frequent).select(key, F.col(value).alias("frequent"))), key, "left")
    spread = F.when(F.col("frequent").isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns))
    rest = table.where(~is_frequent).select(F.col(key).alias("spread"), F.col(value).alias("rare"))
    return found.withColumn("spread", spread).join(rest, "spread", "left").select(
        *rows.columns, F.coalesce("frequent", "rare").alias(value))


def _earlier(rows: DataFrame, key: str, label: str) -> DataFrame:
    """``rows`` with ``source_id``: the smallest other id among the rows with this key, if it is smaller than their own."""
    firsts = rows.groupBy(key).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.where("first_id < last_id").drop("last_id"), label)
    return looked_up(rows, firsts, key, "first_id").withColumn(
        "source_id", F.when(F.col("first_id") < F.col("doc_id"), F.col("first_id"))).drop("first_id", key)


def factors(spans: list[dict]) -> list[tuple[int, int, int]]:
    """Start, end and source of each factor, in order: neighbouring pieces from one source are one factor."""
    out: list[tuple[int, int, int]] = []
    for start, end, source in sorted((s["start"], s["start"] + s["length"], s["source_id"]) for s in spans):
        if out and out[-1][2] == source and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), source)
        else:
            out.append((start, end, source))
    return out


def _per_text(pieces: DataFrame, label: str) -> DataFrame:
    """The pieces of each document and version, joined to factors: ``doc_id``, ``version``, ``spans``."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": a, "length": b - a, "source_id": s} for a, b, s in factors(spans)] for spans in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, _FACTORS)], names=["doc_id", "version", "spans"])

    per_text = pieces.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "length", "source_id")).alias("spans"))
    return stored(per_text.mapInArrow(joined, f"doc_id long, version int, spans {_SPANS}"), label)


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per document and version of its text, the pieces that earlier documents have: ``doc_id``, ``version``, ``spans``.

    ``docs`` has ``doc_id`` and ``text``.  The version is Spark's hash of the text, which
    tells apart rows that share an id.  Documents without such pieces are left out.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            yield _table({"seed": stretches(Words(batch.column(0)), window)[2]})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            words = Words(batch.column(2))
            starts, n_runs, seed = stretches(words, window)
            text = _owner(words, starts)
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False)[text] for i in (0, 1))
            yield _table({"seed": seed, "doc_id": ids, "version": versions, "start": (starts - words.bounds[text]).astype(np.int32),
                          "n_runs": n_runs.astype(np.int32), "stretch": words.runs(starts, n_runs + window - 1)})

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            words = Words(batch.column(2))
            places = batch.column(3)
            text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
            first, n_runs = (places.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            which = np.repeat(np.arange(len(first)), n_runs)
            starts = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
            text = text[which]
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False)[text] for i in (0, 1))
            yield _table({"run": words.runs(words.bounds[text] + starts, window), "doc_id": ids, "version": versions,
                          "start": starts.astype(np.int32)})

    known = docs.where("doc_id is not null and text is not null").select("doc_id", F.hash("text").alias("version"), "text")
    shared = stored(known.select("text").mapInArrow(seeds, "seed long").groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
                    "shared-seeds")
    rows = known.mapInArrow(placed, "seed long, doc_id long, version int, start int, n_runs int, stretch long")
    rows = stored(looked_up(rows, shared, "seed", "n").where("n is not null").drop("seed", "n"), "stretches")
    rows = stored(_earlier(rows, "stretch", "first-stretches"), "long-pieces")

    ends = rows.where("source_id is null").withColumnRenamed("n_runs", "length")
    ends = known.join(sent_if_small(_per_text(ends, "boundaries")), ["doc_id", "version"])
    runs = stored(ends.select("doc_id", "version", "text", "spans").mapInArrow(single, "run long, doc_id long, version int, start int"), "runs")
    pieces = (rows.withColumn("length", F.col("n_runs") + F.lit(window - 1)).drop("n_runs")
              .unionByName(_earlier(runs, "run", "first-runs").withColumn("length", F.lit(window))))
    return _per_text(pieces.where("source_id is not null"), "repeated-spans")


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents without passages of ``window`` words or more that a document with a smaller id has.

    The rows and columns stay, and ``text`` has the kept words joined by single blanks.  Added are
    ``n_words`` (before), ``n_removed`` and ``factors``: start and length of each removed
    passage in words, and the ``source_id`` of an earlier document that has it.  Passages from
    different sources can overlap.  If a name is taken, the new column's ends in an underscore.

    A null text stays null and has no words.  Rows without an id lose nothing, and nothing is
    removed on their account.  Rows with the same id don't count as earlier than one another.
    """
    names = {name: fresh(name, docs.columns) for name in ("n_words", "n_removed", "factors")}
    id_name, version, spans, key = (fresh(name, docs.columns) for name in ("of_id", "version", "spans", "of_version"))
    found = repeated_spans(docs.select("doc_id", "text"), window).select(
        F.col("doc_id").alias(id_name), F.col("version").alias(key), F.col("spans").alias(spans))
    joined = docs.withColumn(version, F.hash("text")).join(
        sent_if_small(found), (F.col("doc_id") == F.col(id_name)) & (F.col(version) == F.col(key)), "left").select(*docs.columns, spans)
    columns = docs.columns
    position = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_words, n_removed = [], [], []
            found = pc.coalesce(batch.column(len(columns)), pa.scalar([], _FACTORS))
            for text, pieces in zip(batch.column(position).to_pylist(), found.to_pylist()):
                words = (text or "").encode().split()  # of bytes, this parts at ASCII white space alone
                n_words.append(len(words))
                if pieces:
                    kept = np.ones(len(words), bool)
                    for piece in pieces:
                        kept[piece["start"]:piece["start"] + piece["length"]] = False
                    words = list(compress(words, kept))
                texts.append(None if text is None else b" ".join(words).decode())
                n_removed.append(n_words[-1] - len(words))
            values = batch.columns[:-1]
            values[position] = pa.array(texts, batch.schema.types[position])
            yield pa.RecordBatch.from_arrays(
                [*values, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), found],
                names=[*columns, *names.values()])

    schema = docs.withColumns({names["n_words"]: F.lit(0).cast("long"), names["n_removed"]: F.lit(0).cast("long"),
                               names["factors"]: F.lit(None).cast(_SPANS)}).schema
    for field in schema.fields:
        field.nullable = True
    return joined.mapInArrow(cut, schema)


def drop_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many of them earlier documents have in passages of 13 or more, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
