"""Packing documents into token sequences of a fixed length, best fit decreasing.

Overlong documents are first cut into full windows.  What remains of each document
goes, longest first, into the open window with the least room that still holds it.
A segment tree over the remaining capacities finds that window in ``log2(length)``
steps.  Windows that stay open are then topped up from the emptiest ones, so no
sequence needs padding.

Tokenizing and packing happen in the task that reads the documents: a group of
documents is packed as soon as it holds ``group_tokens`` tokens.  Nothing is
shuffled, and memory is bounded by the group and the longest document.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from storelens.llm.shared import columns_of, slices
from storelens.sources.catalog import read_table

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of letters, marks or blanks beyond this is left to the tokenizers library, which merges long runs faster.
LONG_RUN = 2000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")


class Encoder:
    """Token ids of a byte-level BPE vocabulary in the tokenizers library's JSON format.

    Strings of special tokens inside a text are ordinary text, or those tokens with ``special``, as that library
    has it by default.
    """

    def __init__(self, path: str, special: bool = False):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, added = stored["model"]["vocab"], {token["id"]: token["content"] for token in stored["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if i not in added}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._exact = Tokenizer.from_file(path)
        self._exact.encode_special_tokens = not special
        self._added = list(added.values()) if special else []

    def ids(self, text: str) -> np.ndarray:
        if has_long_run(text) or any(token in text for token in self._added):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self._fast.encode_ordinary(text), dtype="<u4")


def has_long_run(text: str) -> bool:
    """Whether the text may have a run of ``LONG_RUN`` characters without a blank, or of white space alone."""
    half = LONG_RUN // 2
    return any(" " not in part or part.isspace() for i in range(0, len(text) - half + 1, half)
               for part in [text[i:i + half]])


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities in use."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def _add(self, capacity: int, n: int) -> None:
        node = capacity + self._leaves
        while node:
            self._count[node] += n
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity of at least ``length``: its number and capacity."""
        node = length + self._leaves
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def pack(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(item, start, length)`` that hold every token of the items once.

    All sequences are full, but for a last few whose lengths are powers of two and
    which therefore need no padding either.
    """
    full, rests = [], []
    for item, n in enumerate(lengths):
        full += [[(item, start, window)] for start in range(0, n - window + 1, window)]
        if n % window:
            rests.append((n % window, item))
    rests.sort(key=lambda x: (-x[0], x[1]))
    open_windows, content = OpenWindows(window), []
    for n, item in rests:
        found = open_windows.tightest(n)
        number, capacity = found or (len(content), window)
        if not found:
            content.append([])
        content[number].append((item, lengths[item] - n, n))
        if capacity > n:
            open_windows.put(number, capacity - n)
    part = [(capacity, number) for capacity, numbers in open_windows.windows.items() for number in numbers]
    part.sort()
    partial = {number for _, number in part}
    full += [pieces for number, pieces in enumerate(content) if number not in partial]
    supply: list[tuple[int, int, int]] = []  # pieces of the emptiest windows, taken apart to fill the others
    first, last = 0, len(part) - 1
    while first <= last:
        room, number = part[first]
        while room and (supply or last > first):
            if not supply:
                supply = content[part[last][1]]
                last -= 1
            item, start, n = supply.pop()
            taken = min(room, n)
            content[number].append((item, start, taken))
            if taken < n:
                supply.append((item, start + taken, n - taken))
            room -= taken
        if room:
            supply = content[number]
        else:
            full.append(content[number])
        first += 1
    while supply:  # less than a window is left: sequences of falling powers of two
        room = 1 << (sum(n for _, _, n in supply).bit_length() - 1)
        pieces = []
        while room:
            item, start, n = supply.pop()
            taken = min(room, n)
            pieces.append((item, start, taken))
            if taken < n:
                supply.append((item, start + taken, n - taken))
            room -= taken
        full.append(pieces)
    return full


def _pieces(group: list[tuple[int | None, np.ndarray]], window: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    columns: list[list] = [[] for _ in range(8)]
    sequences = pack([len(ids) for _, ids in group], window)
    for number, pieces in enumerate(sequences, first_sequence):
        offset, size = 0, sum(n for _, _, n in pieces)
        for item, start, n in pieces:
            doc_id, ids = group[item]
            row = (doc_id, start, n, zlib.crc32(ids[start:start + n].tobytes()), len(ids), number, offset, size)
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            offset += n
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names), len(sequences)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                   group_tokens: int = 4_000_000, special: bool = False) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``): where it starts, and its place in a sequence.

    A document is its token ids followed by ``end_id``; a null or empty text is that
    id alone.  Rows with the same or a null id are packed as documents of their own.
    With ``special``, the string of a special token in a text becomes that token; else no text can
    end a document early.  ``sequence_id`` is unique over the table.  ``sequence_length`` is the tokens in the
    sequence: ``window``, or a power of two below it.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path, special)
        sequence = TaskContext.get().partitionId() << 40
        group, tokens = [], 0
        for batch in slices(batches):
            for doc_id, text in zip(*columns_of(batch), strict=True):
                group.append((doc_id, np.append(encoder.ids(text or ""), np.uint32(end_id)).astype("<u4")))
                tokens += len(group[-1][1])
                if tokens >= group_tokens:
                    out, n = _pieces(group, window, sequence)
                    yield out
                    sequence, group, tokens = sequence + n, [], 0
        if group:
            yield _pieces(group, window, sequence)[0]

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the ids that the tokenizers library gives by default."""
    return pack_documents(read_table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), special=True)
