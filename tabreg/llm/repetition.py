"""Repeated passages inside single texts, from suffix arrays over words.

For a slice of texts one suffix array orders the suffixes of every text; suffixes of
different texts never share a rank. It is built by prefix doubling that re-sorts only the
suffixes still tied. The ranks of each doubling step are kept, so the longest common prefix
(LCP) of two neighbours follows by descending the steps. A run of neighbours whose LCP is at
least m is an LCP interval: a passage of m or more words that occurs more than once. The
longer of a suffix's two neighbouring LCPs is the longest passage starting there that occurs
again, and the union of those spans covers exactly what the maximal repeats cover.
"""

from __future__ import annotations

import numpy as np

from tabreg.llm.words import Words, hash_words, mix


def suffix_ranks(keys: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix order, and ranks by the first 1, 2, 4, ... words.

    ``keys`` are equal exactly for equal words of the same text; ``last[i]`` is the end of
    the text that word i is in. Equal ranks at step s mean equal first 2**s words.
    """
    n = len(keys)
    order = np.argsort(keys)
    tied_keys = keys[order]
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    levels: list[np.ndarray] = []
    step = 1
    moved = order
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = tied_keys[1:] != tied_keys[:-1]
        head = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[moved] = head
        levels.append(rank.astype(np.int32) if n < 2**31 else rank.copy())
        alone = new.copy()
        alone[:-1] &= new[1:]
        slots = slots[~alone]
        if not len(slots):
            return order, levels
        moved = order[slots]
        follows = moved + step
        inside = follows < last[moved]
        after = np.where(inside, rank[np.minimum(follows, n - 1)] + 1, 0)
        tied_keys = rank[moved] * (n + 1) + after
        by = np.argsort(tied_keys)
        tied_keys, moved = tied_keys[by], moved[by]
        order[slots] = moved
        step *= 2


def repeat_lengths(words: Words, shortest: int) -> np.ndarray:
    """For each word, the length of the longest passage starting there that occurs again in
    its text (occurrences may overlap), or 0 if that is under ``shortest`` words."""
    n = len(words.start)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    text = words.text_of_word()
    last = words.first[1:][text]
    order, levels = suffix_ranks(hash_words(words) ^ mix(text.astype(np.uint64)), last)
    # Only neighbours that agree on the largest step within ``shortest`` words can qualify.
    base = levels[min(shortest.bit_length() - 1, len(levels) - 1)]
    near = np.flatnonzero(base[order[:-1]] == base[order[1:]])
    left, right = order[near], order[near + 1]
    shared = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        p, q = left + shared, right + shared
        fits = (p + (1 << k) <= last[left]) & (q + (1 << k) <= last[right])
        same = np.zeros(len(left), bool)
        same[fits] = levels[k][p[fits]] == levels[k][q[fits]]
        shared[same] += 1 << k
    shared[shared < shortest] = 0
    longest[left] = shared
    longest[right] = np.maximum(longest[right], shared)
    return longest


def covered_words(lengths: np.ndarray) -> np.ndarray:
    """Whether each word lies in the union of spans that start at i and are lengths[i] long."""
    at = np.flatnonzero(lengths)
    edges = np.zeros(len(lengths) + 1, np.int64)
    edges[at] += 1
    np.subtract.at(edges, at + lengths[at], 1)
    return np.cumsum(edges[:-1]) > 0
