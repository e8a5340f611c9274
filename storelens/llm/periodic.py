"""Finding stretches of a text that repeat with a period, such as a line printed again and again.

A run is a longest possible stretch of words in which words ``period`` apart are equal, at
least twice as long as its smallest period.  All runs of a text are found as follows.

A suffix automaton has a state for every class of word sequences that end in the same
places.  Its links lead from a sequence to shorter ends of it, and form a tree.  The words
are appended one by one.  Every end of the text so far now occurs here last, so the path
from the new state to the root is recoloured with the present place.  Link-cut access does
that by segments of one old colour, of which there are few on average.  If a segment was
coloured ``d`` words ago and has a sequence of ``d`` words, these words directly repeat those
before them: a square.  Extending it to both sides gives the run.

Texts rarely have runs.  So only those parts of a text are put into an automaton where
sequences of half a run's least length come back soon enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.shared import fresh, slices
from storelens.llm.words import Words, mixed

_RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The link of each state (-1 for the root), the length of its longest sequence, and the state of each beginning of ``words``."""
    link, length, follow = [-1], [0], [{}]
    ends = []
    last = 0
    for word in words:
        state = len(link)
        link.append(0)
        length.append(length[last] + 1)
        follow.append({})
        while last != -1 and word not in follow[last]:
            follow[last][word] = state
            last = link[last]
        if last != -1:
            target = follow[last][word]
            if length[target] == length[last] + 1:
                link[state] = target
            else:
                split = len(link)
                link.append(link[target])
                length.append(length[last] + 1)
                follow.append(follow[target].copy())
                link[target] = link[state] = split
                while last != -1 and follow[last].get(word) == target:
                    follow[last][word] = split
                    last = link[last]
        ends.append(state)
        last = state
    return link, length, ends


class LastOccurrences:
    """The tree of links, cut into paths of states that occurred last at the same place.

    Each path is a splay tree ordered by depth; its root has the colour of the whole path
    and points to the state above the path.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.length = length
        self.up = list(link)
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.colour = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner != -1:
            up[inner] = p
        up[p], up[x] = x, g
        if g != -1 and left[g] == p:
            left[g] = x
        elif g != -1 and right[g] == p:
            right[g] = x
        else:
            self.colour[x] = self.colour[p]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) != -1 and (left[p] == x or right[p] == x):
            g = up[p]
            if g != -1 and (left[g] == p or right[g] == p):
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)

    def append(self, state: int, place: int) -> list[int]:
        """Recolour the path from ``state`` to the root; the periods of squares that end at ``place``."""
        squares = []
        below, x = -1, state
        while x != -1:
            self._splay(x)
            if self.right[x] != -1:
                self.colour[self.right[x]] = self.colour[x]
            self.right[x] = below
            above = self.up[x]
            distance = place - self.colour[x]
            if self.colour[x] >= 0 and (self.length[above] if above != -1 else 0) < distance <= self.length[x]:
                squares.append(distance)
            below, x = x, above
        self._splay(state)
        self.colour[state] = place
        return squares


def runs_within(words: list[int], start: int, end: int) -> set[tuple[int, int, int]]:
    """Start, length and period of the runs of a text of which two periods lie between ``start`` and ``end``."""
    link, length, ends = suffix_automaton(words[start:end])
    last = LastOccurrences(link, length)
    found, known_to = set(), {}
    for place, state in enumerate(ends):
        for period in last.append(state, place):
            to = start + place + 1
            if known_to.get(period, 0) >= to:
                continue
            first = to - 2 * period
            while first > 0 and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while to < len(words) and words[to] == words[to - period]:
                to += 1
            known_to[period] = to
            found.add((first, to - first, period))
    return found


def suspects(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Parts of the texts, as places from and to, that hold two periods of every run of ``least`` words or more.

    A run of at least ``least`` words goes on for ``size`` words or more after its first period, with
    ``size`` the half of ``least``.  So from there on, each sequence of ``size`` words has occurred before, no
    further back than that part of the run is long.
    """
    size = (least + 1) // 2
    places = words.full_runs(size)
    text = np.searchsorted(words.bounds, places, "right")
    keys = words.runs(places, size) ^ mixed(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    back = np.zeros(len(places), np.int64)
    back[order[1:][again]] = (places[order[1:]] - places[order[:-1]])[again]
    places, back, text = places[back > 0], back[back > 0], text[back > 0]
    while True:
        cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(text) != 0)) + 1
        sizes = np.diff(np.concatenate([[0], cuts, [len(places)]]))
        near = back <= np.repeat(sizes, sizes) + size - 1
        if near.all():
            break
        places, back, text = places[near], back[near], text[near]
    if not len(places):
        return places, places
    first = places[np.concatenate([[0], cuts])]
    end = first + sizes + size - 1
    start = np.maximum(2 * first - end, words.bounds[text[np.concatenate([[0], cuts])] - 1])
    # Parts that overlap become one.
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] >= end[:-1]])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def text_runs(words: Words, least: int) -> list[list[tuple[int, int, int]]]:
    """Per text, start, length and period of its runs of ``least`` words or more, by start, then period."""
    found: list[set[tuple[int, int, int]]] = [set() for _ in range(len(words.bounds) - 1)]
    own, of_text = [], -1
    for start, end in zip(*suspects(words, least)):
        text = int(np.searchsorted(words.bounds, start, "right")) - 1
        first = words.bounds[text]
        if text != of_text:
            own, of_text = words.hashes[first:words.bounds[text + 1]].tolist(), text
        found[text] |= {run for run in runs_within(own, int(start - first), int(end - first)) if run[1] >= least}
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The documents with every run of ``least`` words or more cut down to its first period.

    The rows and columns stay, and ``text`` has the kept words joined by single blanks.  Added is ``runs``, with
    the ``start`` (a word's number from 0), ``length`` and ``period`` of each run in words, by start, then period; if the
    name is taken, it ends in an underscore.  A word is dropped if any run has it after its first period.
    A null text stays null, and a text without words has no runs.  Repeated rows give a row each.

    A text is one unit of work.  Its repetitive parts need about 1 kB of memory a word.
    """
    columns, name = docs.columns, fresh("runs", docs.columns)
    position = columns.index("text")
    made = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            texts, found = [], text_runs(Words(batch.column(position)), least)
            for text, runs in zip(batch.column(position).to_pylist(), found):
                words = (text or "").encode().split()  # of bytes, this parts at ASCII white space alone
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = compress(words, kept)
                texts.append(None if text is None else b" ".join(words).decode())
            values = batch.columns
            values[position] = pa.array(texts, batch.schema.types[position])
            spans = pa.array([[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found], made)
            yield pa.RecordBatch.from_arrays([*values, spans], names=[*columns, name])

    schema = docs.withColumn(name, F.lit(None).cast(_RUNS)).schema
    for field in schema.fields:
        field.nullable = True
    return docs.mapInArrow(collapsed, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): how many runs it has, its longest, and digests of all runs and of the collapsed text."""
    longest = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(b["length"] - a["length"], F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (collapse_runs(docs.select("doc_id", "text")).withColumn("longest", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256")))
