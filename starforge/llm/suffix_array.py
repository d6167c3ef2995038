"""Suffix sorting by difference covers, over arrays.

Two of every three suffixes are sampled. Their first three symbols are sorted and named,
and the sampled suffixes are then the suffixes of a string of names, two thirds as long,
which is sorted in the same way. Each remaining suffix is one symbol followed by a sampled
suffix, so sorting these pairs and merging both lists gives the order of all.
"""

from __future__ import annotations

import numpy as np


def _named(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the distinct keys."""
    return np.unique(keys, return_inverse=True)[1]


def suffix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """A number per suffix of `symbols` (positive integers below 2 ** 31) that sorts them.

    Suffixes that differ within their first `depth` symbols are in order. Others may have
    any order or the same number.
    """
    n = len(symbols)
    groups = n // 3 + 1
    s = np.zeros(3 * groups + 3, dtype=np.int64)
    s[:n] = symbols
    first = np.arange(0, 3 * groups, 3)
    second, third = first + 1, first + 2
    sample = np.concatenate([second, third])

    limit = int(s.max()) + 1
    pairs = s[:-1] * limit + s[1:]
    if limit > 1 << 15:
        pairs = _named(pairs)
    names = _named(pairs[sample] << 32 | s[sample + 2])
    if depth > 3 and names.max() + 1 < len(names):
        names = suffix_ranks(names + 1, -(-depth // 3))
    rank = np.zeros(len(s), dtype=np.int64)
    rank[sample] = names + 1

    # A remaining suffix is compared with one kind of sampled suffix after one symbol, with the other after two.
    one, one_sampled = (s[at] << 32 | rank[at + 1] for at in (first, second))
    two, two_sampled = (pairs[at] << 32 | rank[at + 2] for at in (first, third))
    one_sorted, two_sorted = np.sort(one), np.sort(two)
    among_sampled = np.append(0, np.cumsum(np.bincount(names)))[names]
    smaller = np.zeros(3 * groups, dtype=np.int64)
    smaller[first] = (
        np.searchsorted(one_sorted, one)
        + np.searchsorted(np.sort(one_sampled), one)
        + np.searchsorted(np.sort(two_sampled), two)
    )
    smaller[second] = among_sampled[:groups] + np.searchsorted(one_sorted, one_sampled)
    smaller[third] = among_sampled[groups:] + np.searchsorted(two_sorted, two_sampled)
    return smaller[:n]


def repeated_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of `starts`, whether the `length` bytes from there on also begin at another one."""
    order = starts[np.argsort(suffix_ranks(text.astype(np.int64) + 1, length)[starts], kind="stable")]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    like_next = np.zeros(len(order) + 1, dtype=bool)
    for i in range(0, len(order) - 1, 4096):
        block = windows[order[i : i + 4097]]
        like_next[i + 1 : i + len(block)] = (block[1:] == block[:-1]).all(axis=1)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order[like_next[1:] | like_next[:-1]]] = True
    return repeated[starts]
