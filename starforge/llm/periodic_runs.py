"""Find stretches of text that repeat with a fixed period, such as a phrase said five times.

A run of period q shows up as a diagonal: words that equal the word q places earlier, one
after the other. An index gives the earlier occurrences of each word, and every occurrence
adds to the match length of its lag. A diagonal that ends long enough is a run.

Most words occur earlier by chance, so the index holds blocks of words instead. A run of
period q matches for at least q words, and for at least six. Lags from 2s to 4s are therefore
followed in steps of s words: each run still contains a whole block, at most 2s earlier
occurrences count per block, and the work stays in proportion to n log n even for a text that
is one word over and over. Where a diagonal begins and ends is then found word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import mixed, random_numbers, sliced, word_hashes

# Shorter runs are left alone.
LEAST_WORDS = 12
# Bits of a hash that tell blocks without any copy apart before sorting.
SLOT_BITS = 21
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def _doubled(blocks: np.ndarray, size: int) -> np.ndarray:
    """Hashes of blocks of twice `size` words from those of `size` words, at every word."""
    following = np.append(blocks[size:], random_numbers(min(size, len(blocks)), 41))
    return mixed(blocks * _FACTOR + following)


def _earlier(blocks: np.ndarray, step: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) for every `step`-th block and each equal block that begins `nearest` to `farthest` words earlier."""
    slots = (blocks >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    known = np.flatnonzero(np.bincount(slots)[slots] > 1)
    if not len(known):
        return known, known
    # The index: places sorted by block, then by position.
    order = np.argsort(blocks[known], kind="stable")
    sorted_blocks = blocks[known[order]]
    group = np.cumsum(np.append(0, sorted_blocks[1:] != sorted_blocks[:-1]))
    index = group * len(blocks) + known[order]
    asked = index[known[order] % step == 0]
    place, base = asked % len(blocks), asked - asked % len(blocks)
    first = np.searchsorted(index, base + np.maximum(place - farthest, 0))
    until = np.searchsorted(index, base + place - nearest, side="right")
    # Near the start of the text, the range may end before the group begins.
    count = np.maximum(until - first, 0)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(place, count)
    return at, at - index[np.repeat(first, count) + inside] % len(blocks)


def _diagonals(levels: list[np.ndarray], nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, lag): maximal stretches of words that equal the word `lag` places earlier."""
    step = 1 << (len(levels) - 1)
    place, lag = _earlier(levels[-1], step, nearest, farthest)
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    # Each block lengthens its diagonal, or begins a new one.
    opens = np.append(True, (lag[1:] != lag[:-1]) | (np.diff(place) != step))[: len(place)]
    begin, lag = place[opens], lag[opens]
    end = place[np.append(opens[1:], True)[: len(place)]] + step
    last = len(levels[0]) - 1
    for size, blocks in reversed([(1 << i, x) for i, x in enumerate(levels[:-1])]):
        ahead = np.minimum(end, last)
        end = end + size * (blocks[ahead] == blocks[ahead - lag])
        back = begin - size
        begin = begin - size * ((back >= lag) & (blocks[np.maximum(back, 0)] == blocks[np.maximum(back - lag, 0)]))
    return begin, end, lag


def text_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs as (text number, start, length, period), sorted in this order except that length comes last."""
    words, begins = word_hashes(texts)
    # A word of its own after each text keeps runs from crossing over.
    stops = begins[1:] + np.arange(len(texts))
    line = np.zeros(len(words) + len(texts), dtype=np.uint64)
    is_word = np.ones(len(line), dtype=bool)
    is_word[stops] = False
    line[is_word], line[stops] = words, random_numbers(len(texts), 40)

    longest = int(np.diff(begins).max(initial=0))
    levels, found = [line, _doubled(line, 1)], []
    nearest, farthest = 1, 7
    while len(line) and longest >= max(LEAST_WORDS, 2 * nearest):
        begin, end, lag = _diagonals(levels, nearest, farthest)
        length = end - begin + lag
        long_enough = length >= np.maximum(LEAST_WORDS, 2 * lag)
        found.append(np.stack([begin - lag, length, lag])[:, long_enough])
        nearest, farthest = farthest + 1, 2 * farthest + 1
        levels.append(_doubled(levels[-1], 1 << (len(levels) - 1)))
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    # A run also matches at multiples of its period; the smallest one counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = np.searchsorted(stops, start)
    return text, start - (begins[text] + text), length, period


def _collapsed(text: str | None, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    words = (text or "").encode().split()
    if len(start):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = compress(words, np.cumsum(change[:-1]) == 0)
    return b" ".join(words).decode()


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed_text), one row per row of `docs`.

    `docs` needs doc_id and text; other columns are ignored. `runs` lists (start, length,
    period) in words, by start and then period: stretches of at least twelve words, and two
    periods, that no neighbouring word extends. Of each run only the first period stays in
    `collapsed_text`, whose words are joined by one space. Words are split at ASCII white
    space and compared by 64-bit hashes. A NULL or empty text has no runs and gives an empty
    text. Repeated rows and NULL ids are treated like any other row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            texts = batch["text"].tolist()
            text, *runs = text_runs(texts)
            cuts = np.searchsorted(text, np.arange(1, len(texts)))
            starts, lengths, periods = (np.split(x, cuts) for x in runs)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "starts": starts,
                    "lengths": lengths,
                    "periods": periods,
                    "collapsed_text": list(map(_collapsed, texts, starts, lengths, periods)),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, starts array<long>, lengths array<long>, periods array<long>, collapsed_text string"
    )
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), "collapsed_text")
