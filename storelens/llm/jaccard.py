"""Joining documents whose sets of word shingles are nearly equal, without losing a pair.

Two sets of similar size whose Jaccard similarity reaches the limit differ in a bounded
number of shingles, ``d``.  Each set is dealt into more than ``d`` parts by hash, and the
hashes of a part are combined by exclusive or.  A difference changes the parity of one
part, so at least one part of the two sets agrees, and its value is a key to join on.
``d`` depends on the size, hence keys are made per band of sizes.

A group of documents with a common key is first compared with one of its members.
What is linked then forms clusters, and only groups that still span several clusters are
compared pair by pair, in blocks, by short parity sketches: their Hamming distance never
exceeds the number of differing shingles.  A long document fills a short sketch, so the pairs
that remain are compared by sketches as long as the sets, a bit for each member.  What
survives is close to the limit or beyond, and is verified on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.shared import columns_of, fresh, sent_if_small, slices, stored
from storelens.sources.catalog import read_table

SKETCH_BITS = 512
#: Members of a group that are compared at once.
BLOCK = 2000
#: Ways to deal a set into parts, tried in turn until one leaves few parts empty.
DEALS = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads them evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run.

    Words are parted by blanks, tabs and line ends, and A-Z counts as a-z.
    """
    from xxhash import xxh3_64_intdigest

    words = text.encode().lower().split()  # of bytes, both touch ASCII alone
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(size, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = runs * _ODD + hashed[i:i + len(runs)]
    return np.unique(_mixed(runs))


@cache
def _bands(percent: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Per band: the largest size of a set, how much linked sets can differ, and the parts to deal them into.

    Some parts stay empty.  There are enough for more than that many others, but for rare sets.
    """
    sizes, differences, parts = [0], [0], [1]
    while sizes[-1] < 1 << 40:
        least = (sizes[-1] + 1) * percent / 100  # the smaller of two sets can be this much below the band
        sizes.append(sizes[-1] * 3 // 2 + 1)
        differences.append(2 * sizes[-1] * (100 - percent) // (100 + percent))
        tried = differences[-1] + 1 + np.arange(50) * (1 + differences[-1] // 100)
        empty = tried * np.exp(-least / tried)
        surely_filled = tried - empty - 3 * np.sqrt(empty)
        parts.append(int(tried[np.minimum(surely_filled, differences[-1] + 1).argmax()]))
    return np.array(sizes), differences, parts


def _parts(hashed: np.ndarray, n: int) -> np.ndarray:
    """Exclusive or of the sorted hashes in each of ``n`` equal ranges, with the range's number mixed in.  Empty ranges are left out."""
    part = ((hashed >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    return np.bitwise_xor.reduceat(hashed, starts) ^ _mixed(part[starts] + _ODD)


def join_keys(hashed: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets share at least one if ``100 * common >= percent * all``.

    Sets can differ in ``d`` places.  If fewer than ``d + 1`` parts have members, the parts that
    agree could all be empty; both sets then are dealt anew, and in the end give every member.
    """
    sizes, differences, parts_of = _bands(percent)
    keys = []
    first = np.searchsorted(sizes, len(hashed))
    last = np.searchsorted(sizes, len(hashed) * 100 // percent)
    for band in range(first, last + 1):
        d = differences[band]
        if not d or not len(hashed):
            continue  # only equal sets are that similar
        for deal in range(DEALS):
            dealt = hashed if deal == 0 else np.sort(_mixed(hashed + np.uint64(deal)))
            parts = _parts(dealt, parts_of[band])
            keys.append(_mixed(parts + np.uint64(band * 8 + deal)))
            if len(parts) > d:
                break
        else:
            keys.append(_mixed(hashed + np.uint64(band * 8 + DEALS)))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def parity_sketch(hashed: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """One bit for each of ``bits`` places, a power of two: whether an odd number of members falls there."""
    counts = np.bincount((hashed & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def long_sketch(hashed: np.ndarray) -> bytes | None:
    """A sketch with at least a bit for each member, or None where the short one has as many."""
    return parity_sketch(hashed, 1 << (len(hashed) - 1).bit_length()) if len(hashed) > SKETCH_BITS else None


def _folded(sketches: pa.Array, n_bytes: int) -> np.ndarray:
    """Sketches of one length as rows of numbers, shortened to ``n_bytes``: places that fall together add up."""
    return np.bitwise_xor.reduce(np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1, n_bytes // 8), axis=1)


def _features(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its number of shingles, a digest of the set, its join keys and its sketches."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            ids, texts, hashes = columns_of(batch)
            sets = [shingles(text or "", size) for text in texts]
            keys = [join_keys(s, percent) for s in sets]
            offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets], pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else [], pa.int64())),
                 pa.array([parity_sketch(s) for s in sets], pa.binary()), pa.array([long_sketch(s) for s in sets], pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "keys", "sketch", "long_sketch"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        read, "doc_id long, text_hash long, n_shingles long, set_key string, keys array<long>, sketch binary, long_sketch binary")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: those whose key occurs again, with the first node of their key here.

    A partition's first and last keys can go on in its neighbours, so their rows always stay.
    """
    held: tuple[np.ndarray, np.ndarray] | None = None
    is_first = True

    def out(keys: np.ndarray, nodes: np.ndarray, at_end: bool) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        stays = sizes > 1
        stays[0] |= is_first
        stays[-1] |= at_end
        rows = np.repeat(stays, sizes)
        return pa.RecordBatch.from_arrays([pa.array(keys[rows]), pa.array(nodes[rows]), pa.array(np.repeat(nodes[starts], sizes)[rows])],
                                          names=["key", "node", "pivot"])

    for batch in batches:
        keys, nodes = (column.to_numpy() for column in batch.columns)
        if held:
            keys, nodes = np.concatenate([held[0], keys]), np.concatenate([held[1], nodes])
        if not len(keys):
            continue
        cut = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
        if cut:
            yield out(keys[:cut], nodes[:cut], False)
            is_first = False
        held = keys[cut:], nodes[cut:]
    if held and len(held[0]):
        yield out(*held, True)


def _compared(percent: int, nearest: bool):
    """Pairs of a block's rows in different clusters whose sketches allow a link.

    With ``nearest``, only one for each row outside the block's largest cluster: that with the closest sketch.
    """

    def pairs(table: pa.Table, block: np.ndarray) -> pa.RecordBatch:
        key = table["key"].to_numpy()
        node, cluster, n, half = (table[c].to_numpy() for c in ("node", "cluster", "n_shingles", "half"))
        bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
        closest, partner = np.full(len(node), SKETCH_BITS + 1), np.zeros(len(node), np.int64)
        found = [np.empty((2, 0), np.int64)]
        near = np.arange(len(node))
        for apart in range(1, len(node)):  # all blocks at once: each row with the one so many places on
            near = near[near + apart < len(node)]
            near = near[block[near + apart] == block[near]]
            if not len(near):
                break
            # Rows of the first half meet those of the second; a block with itself has one half only.
            i = near[(cluster[near + apart] != cluster[near]) & ((half[near + apart] != half[near]) | (half[near] == 2))]
            most = (n[i] + n[i + apart]) * (100 - percent) // (100 + percent)
            possible = np.abs(n[i] - n[i + apart]) <= most
            i, most = i[possible], most[possible]
            distance = np.bitwise_count(bits[i] ^ bits[i + apart]).sum(axis=1, dtype=np.int64)
            i, distance = i[distance <= most], distance[distance <= most]
            if nearest:
                for one, other in ((i, i + apart), (i + apart, i)):
                    closer = distance < closest[one]
                    closest[one[closer]], partner[one[closer]] = distance[closer], other[closer]
            else:
                found.append(np.stack([i, i + apart]))
        if nearest:
            order = np.lexsort((cluster, block))
            starts = np.flatnonzero(np.diff(cluster[order], prepend=-1) | np.diff(block[order], prepend=-1))
            sizes = np.diff(np.append(starts, len(order)))
            by_size = np.lexsort((sizes, block[order[starts]]))
            last = np.flatnonzero(np.diff(block[order[starts]][by_size], append=-1))
            largest = np.zeros(len(node), bool)
            largest[order] = np.repeat(np.isin(np.arange(len(starts)), by_size[last]), sizes)
            one = np.flatnonzero((closest <= SKETCH_BITS) & ~largest)
            found.append(np.stack([one, partner[one]]))
        one, other = np.concatenate(found, axis=1)
        a, b = node[one], node[other]
        return pa.RecordBatch.from_arrays([pa.array(key[one]), pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))],
                                          names=["key", "a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            block = _numbered(held)
            end = int(np.searchsorted(block, block[-1])) if len(block) else 0  # the last block may go on
            if end:
                yield pairs(held.slice(0, end), block[:end])
                held = held.slice(end)
        if held is not None and len(held):
            yield pairs(held, _numbered(held))

    return compare


def _numbered(table: pa.Table) -> np.ndarray:
    """The rows' blocks, numbered from 0 in order."""
    keys, cells = table["key"].to_numpy(), table["cell"].to_numpy()
    return np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1]))])[:len(keys)]


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int, repeats: bool) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets reach the limit.  ``repeats``: some rows of ``docs`` occur again."""
    of_a, of_b = (stored(pairs.select(F.col(side).alias("node")).distinct(), "jaccard-side") for side in ("a", "b"))
    sources = stored(nodes.join(of_a.unionByName(of_b).distinct(), "node", "left_semi").select("node", "doc_id", "text_hash"),
                     "jaccard-wanted")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            ids, texts = columns_of(batch)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(
                [shingles(text or "", size).view(np.int64) for text in texts], pa.list_(pa.int64()))], names=["node", "members"])

    texts = docs.select(F.col("doc_id").alias("source_id"), "text", F.xxhash64("text").alias("source_hash")).join(
        sent_if_small(sources), F.col("source_id").eqNullSafe(F.col("doc_id")) & (F.col("source_hash") == F.col("text_hash")))
    texts = texts.select("node", "text")
    sets = stored((texts.dropDuplicates(["node"]) if repeats else texts).mapInArrow(read, "node long, members array<long>"), "jaccard-sets")

    def side(wanted: DataFrame, name: str) -> DataFrame:
        return sets.join(sent_if_small(wanted), "node", "left_semi").select(F.col("node").alias(name), F.col("members").alias(f"of_{name}"))

    both = pairs.join(side(of_a, "a"), "a").join(side(of_b, "b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return stored(both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), "jaccard-links")


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document (``doc_id``, ``text``): its number of shingles and the smallest id it can reach by links.

    The columns are ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``.

    Two documents link if they have ``percent`` of all their different shingles of ``size``
    words in common.  A shorter text is one shingle.  A null or empty text, or one of white
    space alone, has none and links with nothing.  Each input row gives a row; a null id
    counts only if its component has no other.
    """
    return _with_first(docs, size, percent).select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def _with_first(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document ``doc_id``, ``text_hash``, ``n_shingles`` and ``first``: the least id and text hash of its component.

    Null ids come last.  ``first`` is null for a document without shingles.
    """
    features = stored(_features(docs, size, percent), "jaccard-features")
    nodes = stored(features.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"), F.max("n_shingles").alias("n_shingles"))
        .select("set_key", "first.doc_id", "first.text_hash", "n_shingles", F.monotonically_increasing_id().alias("node")), "jaccard-nodes")
    first = sent_if_small(nodes.select("node", F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash")))
    of_nodes = features.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
    keyed = of_nodes.select(F.explode("keys").alias("key"), "node")
    # Dealing by ranges of both columns spreads the rows of a frequent key over several tasks.
    groups = stored(keyed.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(
        _grouped, "key long, node long, pivot long"), "jaccard-groups")
    sketches = stored(of_nodes.join(sent_if_small(stored(groups.select("node").distinct(), "jaccard-grouped")), "node", "left_semi")
                      .select("node", "n_shingles", "sketch", F.coalesce("long_sketch", "sketch").alias("long_sketch"))
                      .dropDuplicates(["node"]), "jaccard-sketches")

    pivots = groups.groupBy("key").agg(F.min("pivot").alias("root"), F.max("pivot").alias("last")).where("root != last")
    spread = groups.select("key", "pivot").distinct().join(pivots, "key").where("pivot != root")
    stars = stored(groups.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
                   .unionByName(spread.select(F.col("pivot").alias("a"), F.col("root").alias("b"))).distinct(), "jaccard-stars")
    repeats = not features.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty()
    links = _verified(_few_of_each(_possible(_possible(stars, sketches, "sketch", percent), sketches, "long_sketch", percent)), nodes, docs, size, percent, repeats)
    # Most clusters that belong together are joined by their closest members.  Then all other pairs are tried,
    # in the groups where a link between clusters was possible at all.
    for nearest in (True, False):
        clusters = sent_if_small(stored(connected_components(links), "jaccard-clusters"))
        possible = stored(_between_clusters(groups, clusters, sketches).mapInArrow(
            _compared(percent, nearest), "key long, a long, b long"), "jaccard-possible")
        pairs = _possible(stored(possible.select("a", "b").distinct(), "jaccard-pairs"), sketches, "long_sketch", percent)
        pairs = _few_of_each(pairs) if nearest else pairs
        links = links.unionByName(_verified(pairs, nodes, docs, size, percent, repeats))
        groups = groups.join(sent_if_small(stored(possible.select("key").distinct(), "jaccard-open")), "key", "left_semi")

    clusters = connected_components(links)
    reached = nodes.join(clusters, "node", "left").select("set_key", "doc_id", "text_hash", F.coalesce("component", "node").alias("cluster"))
    least = reached.groupBy("cluster").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    of_set = stored(reached.join(least, "cluster").select(
        "set_key", F.struct("first.doc_id", "first.text_hash").alias("first")), "jaccard-components")
    return features.select("doc_id", "text_hash", "n_shingles", "set_key").join(of_set, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", "first")


def _between_clusters(groups: DataFrame, clusters: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of groups that span several clusters, in blocks: sorted by ``key`` and ``cell``.

    A large group is cut into parts, and a cell holds two of them or one.  ``half`` tells the two apart
    and is 2 in a cell of one.
    """
    placed = stored(groups.select("key", "node").join(clusters, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("cluster")), "jaccard-placed")
    split = placed.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.count(F.lit(1)).alias("n")).where(
        "low != high").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = placed.join(stored(split, "jaccard-split"), "key").select(
        "key", "node", "cluster", "parts", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return (cells.join(sketches, "node").select(
        "key", "node", "cluster", "n_shingles", "sketch",
        (F.least("part", "other").cast("long") * F.col("parts") + F.greatest("part", "other")).alias("cell"),
        F.when(F.col("part") == F.col("other"), 2).otherwise((F.col("part") < F.col("other")).cast("int")).alias("half"))
        .repartition("key", "cell").sortWithinPartitions("key", "cell"))


def _few_of_each(pairs: DataFrame) -> DataFrame:
    """Two pairs at most for each ``a``, for the steps that only form clusters: those with the least and the greatest ``b``."""
    ends = pairs.groupBy("a").agg(F.array_distinct(F.array(F.min("b"), F.max("b"))).alias("ends"))
    return stored(ends.select("a", F.explode("ends").alias("b")), "jaccard-few")


def _possible(pairs: DataFrame, sketches: DataFrame, sketch: str, percent: int) -> DataFrame:
    """The pairs whose sketches, those of column ``sketch``, allow a link."""
    a = sketches.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col(sketch).alias("s_a"))
    b = sketches.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col(sketch).alias("s_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 32 << 20):
            n_a, n_b = batch.column(2).to_numpy(), batch.column(4).to_numpy()
            most = (n_a + n_b) * (100 - percent) // (100 + percent)
            of_a, of_b = batch.column(3), batch.column(5)
            lengths = np.stack([pc.binary_length(of_a).to_numpy(), pc.binary_length(of_b).to_numpy()])
            kept = np.abs(n_a - n_b) <= most
            for both in np.unique(lengths[:, kept], axis=1).T:
                rows = np.flatnonzero(kept & (lengths == both[:, None]).all(axis=0))
                apart = _folded(of_a.take(pa.array(rows)), min(both)) ^ _folded(of_b.take(pa.array(rows)), min(both))
                kept[rows] = np.bitwise_count(apart).sum(axis=1, dtype=np.int64) <= most[rows]
            yield batch.select([0, 1]).filter(pa.array(kept))

    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "s_a", "n_b", "s_b")
    return stored(joined.mapInArrow(compare, "a long, b long"), "jaccard-possible")


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-copies: of each group the document with the smallest id stays.

    Null ids come last.  Among different texts under that id, the one with the smallest hash stays.
    Of rows with the same id and text one stays.
    """
    groups = stored(_with_first(docs, size, percent), "jaccard-result")
    is_first = F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")))
    copy_id, copy_hash = fresh("copy_id", docs.columns), fresh("copy_hash", docs.columns)
    copies = stored(groups.where(~is_first).select(F.col("doc_id").alias(copy_id), F.col("text_hash").alias(copy_hash)).distinct(),
                    "jaccard-copies")
    kept = docs.join(sent_if_small(copies), F.col("doc_id").eqNullSafe(F.col(copy_id))
                     & F.xxhash64("text").eqNullSafe(F.col(copy_hash)), "left_anti")
    repeats = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeats.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def jaccard_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among all documents: 85 % of their runs of four words in common."""
    return jaccard_components(read_table(spark, root, "documents"), size=4, percent=85).drop("text_hash")
