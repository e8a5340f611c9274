"""Suffix arrays over the word streams of many pages, to find the stretches of words that pages share.

The streams of some pages are put one after another, and the places where a stretch can start are
sorted by what follows.  Stretches that are equal then lie side by side, wherever they come from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """The places of a sequence, sorted by its ``depth`` numbers from there on at least (fewer at the end).

    Each round sorts by twice as many numbers as the one before, as the order of the second half is known.
    """
    rank = np.unique(tokens, return_inverse=True)[1]
    order, length = np.argsort(rank, kind="stable"), 1
    while length < min(depth, len(tokens)):
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        both = rank * (len(tokens) + 1) + after
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
        length *= 2
    return order


def pages_per_stretch(words: pa.Array, starts: pa.Array, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """On how many of some pages each stretch of ``run`` words occurs.

    ``words`` has a number for each word of each block of each page.  ``starts`` has one for each stretch, and one for
    a whole block of fewer words.  Returns the different numbers of ``starts``, each with its count of pages and one of these.
    """
    blocks, names = words.flatten(), starts.flatten().flatten().to_numpy(zero_copy_only=False)
    page = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy(zero_copy_only=False))
    n_words, n_starts = (x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in (blocks, starts.flatten()))
    if not len(names):
        return names, names, names
    # Zeros between the blocks keep stretches inside them, and make short blocks equal only as a whole.
    block = np.repeat(np.arange(len(n_words)), n_words)
    tokens = np.zeros(n_words.sum() + len(n_words) * run, np.int64)
    tokens[np.arange(len(block)) + block * run] = blocks.flatten().to_numpy(zero_copy_only=False)
    first = np.cumsum(n_words) - n_words + np.arange(len(n_words)) * run
    of_block = np.repeat(np.arange(len(n_words)), n_starts)
    places = first[of_block] + np.arange(len(names)) - (np.cumsum(n_starts) - n_starts)[of_block]

    stretch_at = np.full(len(tokens), -1)
    stretch_at[places] = np.arange(len(names))
    in_order = stretch_at[suffix_array(tokens, run)]
    in_order = in_order[in_order >= 0]
    here, before = places[in_order[1:]], places[in_order[:-1]]
    is_new = np.ones(len(names), bool)
    is_new[1:] = np.any([tokens[here + i] != tokens[before + i] for i in range(run)], axis=0)
    group = np.cumsum(is_new) - 1
    its_page = page[of_block[in_order]]
    on_page = np.unique(group * len(words) + its_page)
    return names[in_order[is_new]], np.bincount(on_page // len(words)), its_page[is_new]
