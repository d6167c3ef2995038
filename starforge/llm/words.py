"""Hashes of the words of many texts at once, as arrays.

A word is a run of bytes other than the six ASCII white-space characters (space, tab,
line feed, vertical tab, form feed, return), which is also what `bytes.split()` returns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

# Bytes hashed at once; arrays of this size stay in the processor's cache.
BLOCK = 1 << 17
# Characters of text handled at once in a task, unless a single text is longer.
SLICE = 2_000_000
_STEP = 0x9E3779B97F4A7C15
# An odd number and its inverse modulo 2 ** 64.
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each unsigned 64-bit integer scrambled so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(n: int, seed: int) -> np.ndarray:
    """`n` fixed pseudo-random unsigned 64-bit integers."""
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(_STEP))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=2)
def _tables(fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    values = random_numbers(256, 1)
    white = np.zeros(256, dtype=bool)
    white[[*range(9, 14), 32]] = True
    values[white] = 0
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values, white


@lru_cache(maxsize=2)
def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(_BASE, n), powers(_INVERSE, n)


def word_hashes(texts: list[str | None], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All words' 64-bit hashes, and where each text's words begin (one entry more than texts).

    None has no words. With `fold_case`, A-Z hash like a-z.
    """
    values, white = _tables(fold_case)
    encoded = [(t or "").encode() for t in texts]
    ends = np.cumsum([len(t) + 1 for t in encoded])
    data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
    at, size, hashes, places = 0, BLOCK, [], []
    while at < len(data):
        block = data[at : at + size]
        space = white[block]
        gaps = np.flatnonzero(space)
        if not len(gaps):  # one word fills the block
            size *= 2
            continue
        length = int(gaps[-1]) + 1
        block, space = block[:length], space[:length]
        starts = np.flatnonzero(~space & np.append(True, space[:-1]))
        if len(starts):
            up, down = _weights(size)
            sums = np.add.reduceat(values[block] * up[:length], starts)
            hashes.append(mixed(sums * down[starts]))
            places.append(starts + at)
        at, size = at + length, BLOCK
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    begins = np.append(0, np.searchsorted(np.concatenate(places), ends))
    return np.concatenate(hashes), begins


def sequence_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words; empty if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for offset, factor in enumerate(random_numbers(length, seed) | np.uint64(1)):
        total += words[offset : offset + n] * factor
    return mixed(total)


def sliced(batches: Iterable[pd.DataFrame], characters: int = SLICE) -> Iterator[pd.DataFrame]:
    """The rows of all batches in slices of about that many characters, so that arrays stay small."""
    for batch in batches:
        until = batch["text"].str.len().fillna(0).cumsum().to_numpy()
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(until // characters)) + 1):
            if len(part):
                yield batch.iloc[part[0] : part[-1] + 1]
