"""The words of many texts at once, as 64-bit numbers, and numbers that stand for runs of them.

Words are parted by blanks, tabs and line ends.  Equal words have equal numbers on every
machine, and so have equal runs, whatever stands around them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))
_BYTES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 64, 256, np.uint64)
#: Words whose bytes are weighed at once; it bounds the memory for long texts.
_CHUNK = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads them evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a column of texts: those of text ``i`` have the places ``bounds[i]`` to ``bounds[i + 1]``.

    A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        filled = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
        data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        edges = offsets - offsets[0]
        is_word = (data != 32) & ((data < 9) | (data > 13))
        begins = is_word.copy()
        begins[1:] &= ~is_word[:-1]
        inner = edges[edges < len(data)]
        begins[inner] = is_word[inner]
        starts = np.flatnonzero(begins)
        self.bounds = np.searchsorted(starts, edges)
        self.hashes = np.empty(len(starts), np.uint64)
        for i in range(0, len(starts), _CHUNK):
            part = starts[i:i + _CHUNK + 1]
            stop = part[_CHUNK] if len(part) > _CHUNK else len(data)
            part = part[:_CHUNK]
            # Each byte weighs by its place in the chunk; dividing by the first one's weight leaves its place in the word.
            weighed = _BYTES[data[part[0]:stop]] * powers(BASE, stop - part[0]) * is_word[part[0]:stop]
            self.hashes[i:i + _CHUNK] = np.add.reduceat(weighed, part - part[0]) * powers(BACK, stop - part[0])[part - part[0]]
        self.hashes = mixed(self.hashes)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers(BASE, len(starts)))])
        self._back = powers(BACK, len(starts) + 1)

    def runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """A number for each run of words, given its first place and its length."""
        return mixed((self._sums[starts + lengths] - self._sums[starts]) * self._back[starts] + np.asarray(lengths).astype(np.uint64))

    def full_runs(self, length: int) -> np.ndarray:
        """The places where a run of this length starts that doesn't leave its text."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds)) - length
        places = np.arange(len(self.hashes))
        return places[places <= last]
