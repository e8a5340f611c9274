"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned under which the signs of a vector's components lose as little as
possible.  The signs are its code.  The code is cut into substrings, each the key of one
table: vectors a few bits apart agree in some substring.  Vectors that meet in a table
are compared by their original components.

Equal vectors are counted once and stand for all their copies.  A pair that meets in
several tables counts in the first.  A group reports for each vector how many others
it links with and one link that keeps the group's clusters together, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.shared import stored
from storelens.llm.vectors import dimensions, is_comparable, matrix, sample_matrix
from storelens.sources.catalog import read_table

#: Members of a table's bucket that one task compares at once; larger buckets are cut.
BLOCK = 1000


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """The rotation for which the signs of ``x @ rotation`` are nearest to the values, for vectors of length one.

    Each vector also counts with its opposite.  So the signs are balanced around zero, where angles are measured.
    """
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    sample = np.concatenate([sample, -sample])
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(sample @ rotation >= 0, 1.0, -1.0).T @ sample)
        rotation = (left @ right).T
    return rotation


def table_plan(n: int, width: int, least: float, missed: float) -> tuple[int, int]:
    """Bits of a table's key and the number of tables.

    Buckets hold a few vectors on average.  Two vectors whose cosine is ``least`` differ in a bit
    with probability ``acos(least) / pi``, and are in no common bucket with probability ``missed``.
    """
    bits = min(width, max(4, math.ceil(math.log2(max(n, 1) / 4 + 1))), 60)
    meets = (1 - math.acos(least) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - meets))) if meets < 1 else 1


def _linked(width: int, least: float):
    """For each row of a bucket its number of links to others there, and the least node of its cluster."""

    def links(table: pa.Table, block: np.ndarray) -> pa.RecordBatch:
        node, half, copies, place = (table[c].to_numpy() for c in ("node", "half", "copies", "place"))
        keys = np.array(table["keys"].to_pylist(), dtype=np.int64)
        vectors = matrix(table["vector"], width)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        earlier = np.arange(keys.shape[1]) < place[:, None]
        count, cluster = np.zeros(len(node), np.int64), node.copy()
        ends = []
        near = np.arange(len(node))
        for apart in range(1, len(node)):  # all buckets at once: each row with the one so many places on
            near = near[near + apart < len(node)]
            near = near[block[near + apart] == block[near]]
            if not len(near):
                break
            i = near[(half[near + apart] != half[near]) | (half[near] == 2)]
            i = i[np.einsum("ij,ij->i", vectors[i], vectors[i + apart]) >= least]
            i = i[~((keys[i] == keys[i + apart]) & earlier[i]).any(axis=1)]
            count[i] += copies[i + apart]
            count[i + apart] += copies[i]
            ends.append(np.stack([i, i + apart]))
        one, other = np.concatenate([*ends, np.empty((2, 0), np.int64)], axis=1)
        while True:
            low = np.minimum(cluster[one], cluster[other])
            if (cluster[one] == low).all() and (cluster[other] == low).all():
                break
            np.minimum.at(cluster, one, low)
            np.minimum.at(cluster, other, low)
        found = count > 0
        return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (node, count, cluster)], names=["node", "links", "cluster"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            block = _numbered(held)
            end = int(np.searchsorted(block, block[-1])) if len(block) else 0  # the last bucket may go on
            if end:
                yield links(held.slice(0, end), block[:end])
                held = held.slice(end)
        if held is not None and len(held):
            yield links(held, _numbered(held))

    return compare


def _numbered(table: pa.Table) -> np.ndarray:
    """The rows' buckets, numbered from 0 in order."""
    same = [table[c].to_numpy()[1:] == table[c].to_numpy()[:-1] for c in ("place", "key", "cell")]
    return np.concatenate([[0], np.cumsum(~(same[0] & same[1] & same[2]))])[:len(table)]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, missed: float = 0.01, sample_rows: int = 5000) -> DataFrame:
    """Links between vectors (``vec_id``, ``embedding``) whose cosine is at least ``least``.

    A row per input row: ``n_links``, the number of other rows it links with; ``component_id``, the
    smallest id it can reach; ``kept``, whether that is its own.  Vectors that are null, zero or not
    finite link with nothing.  ``missed`` is the expected share of links just at the limit that
    no table finds; closer vectors are missed less.  The rotations are learned from at
    most ``sample_rows`` vectors.
    """
    identity = F.concat_ws(":", F.xxhash64(F.lit(1), "embedding"), F.xxhash64(F.lit(2), "embedding"))
    rows = vectors.select("vec_id", "embedding", F.when(is_comparable("embedding"), identity).alias("vector_key"))
    nodes = stored(rows.where("vector_key is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "near-vectors")
    n, width = nodes.count(), dimensions(nodes, "vector")
    bits, tables = table_plan(n, width, least, missed)
    sample = sample_matrix(nodes, "node", "vector", sample_rows, width) if n else np.eye(width)
    per_code = max(1, width // bits)
    rotations = [learn_rotation(sample, seed) for seed in range(math.ceil(tables / per_code))]
    powers = 1 << np.arange(bits, dtype=np.int64)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
            signs = [x @ rotation >= 0 for rotation in rotations]
            keys = np.stack([code[:, i * bits:(i + 1) * bits] @ powers for code in signs for i in range(per_code)][:tables], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                             names=["node", "vector", "copies", "keys"])

    kind = dict(nodes.dtypes)["vector"]
    codes = stored(nodes.select("node", "vector", "copies").mapInArrow(
        coded, f"node long, vector {kind}, copies long, keys array<long>"), "near-codes")
    placed = codes.select("node", F.posexplode("keys").alias("place", "key"))
    large = stored(placed.groupBy("place", "key").count().where(F.col("count") > BLOCK).select(
        "place", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("cuts")), "near-large")
    cuts = F.coalesce("cuts", F.lit(1))
    cells = (codes.select("*", F.posexplode("keys").alias("place", "key")).join(large, ["place", "key"], "left")
             .withColumn("cuts", cuts).withColumn("part", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .select("node", "vector", "copies", "keys", "place", "key",
                     (F.least("part", "other").cast("long") * F.col("cuts") + F.greatest("part", "other")).alias("cell"),
                     F.when(F.col("part") == F.col("other"), 2).otherwise((F.col("part") < F.col("other")).cast("int")).alias("half")))
    found = stored(cells.repartition("place", "key", "cell").sortWithinPartitions("place", "key", "cell").mapInArrow(
        _linked(width, least), "node long, links long, cluster long"), "near-found")

    clusters = connected_components(found.select(F.col("node").alias("a"), F.col("cluster").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.join(clusters, "node", "left").join(counted, "node", "left").select(
        "vector_key", "first_id", F.coalesce("component", "node").alias("cluster"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least_ids = placed.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    of_vector = stored(placed.join(least_ids, "cluster").select("vector_key", "n_links", "component_id"), "near-components")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "vector_key").join(of_vector, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links at a cosine of 0.95 or more among all embeddings."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
