"""Finding and masking secrets in texts.

Three patterns name well-known shapes: assignments to a password-like name, access
key ids and long hexadecimal numbers.  Anything else is found by randomness: a
window slides over each long unbroken string, and the Shannon entropy of its
characters is kept up to date from the counts of the one that enters and the one
that leaves.  Each character class has its own threshold, as a random hexadecimal
string can't reach the entropy of a random base-64 one.  An allow list suppresses
strings that are random by nature but public, such as link paths and checksums.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shared import columns_of, slices
from storelens.sources.catalog import read_table

#: Kind, pattern, group whose length counts, least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: No match can be long enough without one of these; the search for them is much faster than the patterns.
HINTS = {"assign": re.compile(r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12}"), "access": re.compile(r"AKIA[A-Z0-9]{14}"),
         "hex": re.compile(r"[0-9a-f]{16}")}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character class, its members, least entropy in bits per character of a window.
CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("alphanumeric", re.compile(r"[A-Za-z0-9]+"), 3.7),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
#: Public strings: links to their end, checksums behind the name of their method, unique ids, words and numbers in a row.
PUBLIC = re.compile(r"(?:https?://|www\.)\S*|(?:sha(?:1|256|512)|md5)[:=-][A-Za-z0-9+/_=-]*", re.IGNORECASE)
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:[A-Za-z]+[/_-])*[A-Za-z]+|[0-9=_/+-]+")
_BITS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def random_window(text: str, least_bits: float, window: int = WINDOW) -> bool:
    """Whether some window of the text has at least this entropy per character."""
    counts: dict[str, int] = {}
    total = 0.0  # the sum of n * log2(n) over the counts; the entropy is log2(window) - total / window
    most = window * (math.log2(window) - least_bits)
    for i, entering in enumerate(text):
        n = counts.get(entering, 0)
        counts[entering] = n + 1
        total += _BITS[n + 1] - _BITS[n]
        if i >= window:
            leaving = text[i - window]
            n = counts[leaving]
            counts[leaving] = n - 1
            total += _BITS[n - 1] - _BITS[n]
        if i >= window - 1 and total <= most + 1e-9:
            return True
    return False


def _covered(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the sorted spans, which don't overlap, has all of a stretch."""
    before = bisect_right(spans, (start, math.inf)) - 1
    return before >= 0 and spans[before][1] >= end


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, by start, then kind in the order of the patterns, ``random`` last.

    Positions count code points, and the end is exclusive.  Spans of different kinds
    can overlap; a random string isn't reported again if spans of patterns cover all of it.
    """
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if HINTS[kind].search(text):
            found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    known: list[tuple[int, int]] = []
    for start, _, end, _ in sorted(found):
        if known and start <= known[-1][1]:
            known[-1] = (known[-1][0], max(end, known[-1][1]))
        else:
            known.append((start, end))
    public = None
    for m in CANDIDATE.finditer(text):
        if _covered(known, m.start(), m.end()) or ALLOWED.fullmatch(m.group()):
            continue
        least_bits = next(bits for _, members, bits in CLASSES if members.fullmatch(m.group()))
        if random_window(m.group(), least_bits):
            if public is None:  # few texts come this far
                public = [p.span() for p in PUBLIC.finditer(text)]
            if not _covered(public, m.start(), m.start() + 1):
                found.append((m.start(), len(PATTERNS), m.end(), "random"))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``[secret]``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each document (``doc_id``, ``text``): one row per input row.

    ``spans`` has ``start``, ``end`` and ``kind``; a null or empty text has none.
    Repeated rows and null ids give a row each.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, texts = columns_of(batch)
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(text or "")] for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scanned, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every secret in ``text`` masked; a null text stays null."""
    position = docs.columns.index("text")

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text and mask(text, secret_spans(text)) for text in batch.column(position).to_pylist()]
            yield batch.set_column(position, batch.schema.field(position), pa.array(texts, batch.schema.types[position]))

    return docs.mapInArrow(masked, docs.schema)


def _written(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: matches of each pattern, a digest of their positions, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, root, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind, *_ in PATTERNS),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
