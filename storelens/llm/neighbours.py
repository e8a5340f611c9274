"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, the sides of random planes it lies
on, and keeps the vectors sorted by it.  A query descends each tree to the entries that
share the longest prefix with its own string.  It then ascends all trees together, one bit
at a time, until the shared prefixes hold enough candidates.  These are ranked by their
inner product with the query.

Vectors are dealt into shards by hash, and queries into blocks.  A task has one shard's
forest and one block, so its memory is bounded, and no vector can make a task large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.shared import stored
from storelens.llm.vectors import dimensions, is_comparable, matrix
from storelens.sources.catalog import read_table

BITS = 32


class Forest:
    """The sorted strings of some vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, planes: np.ndarray):
        self._vectors, self._planes = vectors, planes
        codes = self._codes(vectors)
        self._order = np.argsort(codes, axis=1, kind="stable")
        self._sorted = np.take_along_axis(codes, self._order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bits of each tree as one number, the first bit highest."""
        sides = np.einsum("nd,tdb->tnb", vectors, self._planes, optimize=True) >= 0
        return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query the vectors that share the longest prefix in all trees that gives ``enough`` entries."""
        codes = self._codes(queries)
        start, end = np.zeros((2, *codes.shape), np.int64)
        open_queries = np.arange(len(queries))
        for depth in range(BITS, -1, -1):
            rest = (1 << (BITS - depth)) - 1
            for tree, entries in enumerate(self._sorted):
                low = codes[tree, open_queries] & ~rest
                start[tree, open_queries] = np.searchsorted(entries, low, "left")
                end[tree, open_queries] = np.searchsorted(entries, low | rest, "right")
            open_queries = open_queries[(end - start)[:, open_queries].sum(axis=0) < enough]
            if not len(open_queries):
                break
        for query in range(len(queries)):
            found = np.zeros(len(self._vectors), bool)
            for tree, order in enumerate(self._order):
                found[order[start[tree, query]:end[tree, query]]] = True
            yield np.flatnonzero(found)


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 20, trees: int = 20, share: float = 0.8,
                       shard_rows: int = 20_000, block_rows: int = 1000) -> DataFrame:
    """For the rows of ``vectors`` (``vec_id``, ``embedding``) that are queries, the ``k`` nearest other rows found.

    Nearness is the inner product in double precision; ties go to the smaller id.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.  Vectors that are null, zero or not finite take no part.  Of rows
    with the same id, each is a query and a candidate of its own.  A query ascends until the trees together
    offer ``share`` of its shard's rows and ``25 * k`` more, repeats included.
    """
    usable = stored(vectors.where(is_comparable("embedding")).select(
        "vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.monotonically_increasing_id().alias("row")), "forest-vectors")
    sizes = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking")).first()
    width = dimensions(usable, "vector")
    shards, blocks = 1 + sizes.n // shard_rows, 1 + sizes.asking // block_rows
    planes = np.random.default_rng(5).normal(size=(trees, width, BITS))
    kind = dict(usable.dtypes)["vector"]

    def dealt(rows: DataFrame, own: int, others: int, queries: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("row", F.lit(int(queries))), F.lit(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        shard, block = (other, mine) if queries else (mine, other)
        return rows.select(shard.alias("shard"), "*").select(
            "*", block.alias("block")).select("shard", "block", F.lit(queries).alias("asking"), "row", "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        forest, cell, ids, rows = None, None, None, None
        for batch in batches:
            marks = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            ends = [*(np.flatnonzero((np.diff(marks, axis=1) != 0).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip([0, *ends], ends):
                if start == end:
                    continue
                part, here = batch.slice(start, end - start), tuple(marks[:2, start])
                if here != cell:
                    held, forest, cell = [], None, here
                if not marks[2, start]:
                    held.append(part)
                    continue
                if forest is None and held:
                    table = pa.Table.from_batches(held)
                    rows, ids, points = table["row"].to_numpy(), table["vec_id"].to_numpy(), matrix(table["vector"], width)
                    forest, held = Forest(points, planes), []
                if forest is not None:
                    yield from answers(part, forest, points, ids, rows)

    def answers(part: pa.RecordBatch, forest: Forest, points: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        queries = matrix(part.column(5), width)
        out: list[tuple] = []
        for row, query_id, query, found in zip(part.column(3).to_pylist(), part.column(4).to_pylist(), queries,
                                               forest.candidates(queries, int(share * len(rows)) + 25 * k), strict=True):
            found = found[rows[found] != row]
            scores = points[found] @ query
            if len(found) > k:
                least = np.partition(scores, -k)[-k]
                found, scores = found[scores >= least], scores[scores >= least]
            best = np.lexsort((ids[found], -scores))[:k]
            out += [(row, query_id, vec_id, score) for vec_id, score in zip(ids[found[best]].tolist(), scores[best].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out, strict=True) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)],
            names=["row", "query_id", "vec_id", "score"])

    cells = dealt(usable, shards, blocks, False).unionByName(dealt(usable.where("asks"), blocks, shards, True))
    found = (cells.repartition(shards * blocks, "shard", "block").sortWithinPartitions("shard", "block", "asking")
             .mapInArrow(search, "row long, query_id long, vec_id long, score double"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
