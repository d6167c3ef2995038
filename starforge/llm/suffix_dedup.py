"""Remove every string of bytes that occurs more than once in the corpus, by sorting suffixes.

Suffixes that share their first `length` bytes are neighbours in a suffix array, so comparing
neighbours finds all repeated strings. The array is built in parts that tasks sort on their own:

1. Every window of `length` bytes has an anchor, the stretch of `ANCHOR` bytes within it that
   has the smallest hash. Equal windows have equal anchors, so only windows whose anchor
   occurs twice are looked at, and each part of the array takes all windows of its anchors.
2. Consecutive windows with the same anchor form a segment. Segments with equal bytes repeat
   each other as a whole; one of them is sorted on behalf of all.
3. The suffixes of each part are sorted by the difference-cover algorithm (`suffix_array`),
   and the prefixes of neighbours are compared.

An anchor with very many different surroundings, such as the edge of a passage that half of
the corpus quotes, does not fit one part. Its windows are counted by digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.suffix_array import repeated_prefixes
from starforge.llm.words import mixed, powers, random_numbers, sliced

ANCHOR = 64
# Segments of a part, on average.
PART_SEGMENTS = 1000
# Different surroundings of one anchor that a task can sort: about 2 MB of text and 300 MB of arrays.
MOST_SURROUNDINGS = 8000
# Characters hashed at once; arrays of this size stay in the processor's cache.
SLICE = 200_000
_BASE = 0xD1342543DE82EF95
_PLACE = np.uint64((1 << 24) - 1)


@lru_cache(maxsize=1)
def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(_BASE, n), powers(pow(_BASE, -1, 1 << 64), n)


class _Hashes:
    """Hashes of any stretch of bytes, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _weights(1 << max(len(data), 2 * SLICE).bit_length())
        self.sums = np.append(np.uint64(0), np.cumsum(random_numbers(256, 50)[data] * up[: len(data)], dtype=np.uint64))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.down[starts])

    def all(self, length: int) -> np.ndarray:
        found = self.sums[length:] - self.sums[:-length]
        return mixed(found * self.down[: len(found)])


def byte_segments(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text number, first window, windows, anchor and content hash."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if sizes.max(initial=0) < length:
        return {k: np.zeros(0, dtype=np.int64) for k in ("text", "start", "windows", "anchor", "content")}
    hashes = _Hashes(data)
    grams = hashes.all(ANCHOR)
    # Hash and place in one number, so that one comparison finds the smallest and the first of equals.
    lowest = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    covered, width = 1, length - ANCHOR + 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[step:], lowest[:-step])
        covered += step
    # A segment ends where the anchor changes or the text does.
    changes = lowest[1:] != lowest[:-1]
    changes[begins[(begins > 0) & (begins < len(lowest))] - 1] = True
    first = np.append(0, np.flatnonzero(changes) + 1)
    text = np.searchsorted(begins, first, side="right") - 1
    after = np.minimum(np.append(first[1:], len(lowest)), (begins + sizes)[text] - length + 1)
    first, text, after = (x[after > first] for x in (first, text, after))
    place = first + ((lowest[first].astype(np.int64) - first) & int(_PLACE))
    windows = after - first
    # The first and last window overlap, so together they fix all bytes of the segment.
    content = mixed(hashes.at(first, length) * np.uint64(3) + mixed(hashes.at(after - 1, length)) + windows.astype(np.uint64))
    return {
        "text": text,
        "start": first - begins[text],
        "windows": windows,
        "anchor": grams[place].view(np.int64),
        "content": content.view(np.int64),
    }


def _segments(docs: DataFrame, length: int, columns: list[str]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches, SLICE):
            found = byte_segments([(t or "").encode() for t in batch["text"]], length)
            found["doc_id"] = batch["doc_id"].to_numpy()[found["text"]]
            yield pd.DataFrame({c: found[c] for c in columns})

    return docs.mapInPandas(run, ", ".join(f"{c} long" for c in columns))


def _inside(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _window_starts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some segments, the row of each window, and where it starts in these bytes."""
    sizes, windows = rows["bytes"].map(len).to_numpy(), rows["windows"].to_numpy()
    row = np.repeat(np.arange(len(rows)), windows)
    return np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8), row, (np.cumsum(sizes) - sizes)[row] + _inside(windows)


def _lone_windows(pieces: DataFrame, length: int) -> DataFrame:
    """(doc_id, start): windows of segments without a copy that occur in no other segment either."""
    parts = F.ceil(F.lit(pieces.count()) / PART_SEGMENTS).cast("long")

    def sort_part(rows: pd.DataFrame) -> pd.DataFrame:
        text, row, at = _window_starts(rows)
        lone = ~repeated_prefixes(text, at, length) & rows["single"].to_numpy()[row]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[lone]], "start": (rows["start"].to_numpy()[row] + _inside(rows["windows"].to_numpy()))[lone]})

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text, row, at = _window_starts(rows)
            yield pd.DataFrame(
                {
                    "digest": _Hashes(text).at(at, length).view(np.int64),
                    "doc_id": rows["doc_id"].to_numpy()[row],
                    "start": rows["start"].to_numpy()[row] + _inside(rows["windows"].to_numpy()),
                    "single": rows["single"].to_numpy()[row],
                }
            )

    few = pieces.where(F.col("surroundings") <= MOST_SURROUNDINGS)
    sorted_parts = few.groupBy(F.pmod(F.xxhash64("anchor"), parts)).applyInPandas(sort_part, "doc_id long, start long")
    many = pieces.where(F.col("surroundings") > MOST_SURROUNDINGS).mapInPandas(digests, "digest long, doc_id long, start long, single boolean")
    once = many.groupBy("digest").agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("doc_id", "start", "single")])
    return sorted_parts.unionByName(once.where("n = 1 and single").select("doc_id", "start"))


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept), one row per row of `docs`.

    `docs` needs doc_id (a unique integer) and text; other columns are ignored. A byte of the
    UTF-8 text goes if a string of `length` bytes around it also starts anywhere else, in
    another document or the same one; all copies go. Strings are judged on the input and never
    cross documents. `n_spans` counts the removed stretches. `kept` is binary, since a cut may
    fall inside a character. A NULL or empty text has no bytes. Rows with a NULL doc_id stay
    whole and their strings do not count.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null")
    # Stored, so that the join can split an anchor with very many segments over several tasks.
    anchors = stored(
        _segments(known, length, ["anchor"]).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "byte-anchors"
    )
    columns = ["doc_id", "start", "windows", "anchor", "content"]
    segments = stored(_segments(known, length, columns).join(anchors, "anchor", "left_semi"), "repeated-byte-anchors")
    contents = stored(
        segments.groupBy("anchor", "content").agg(
            F.min(F.struct("doc_id", "start", "windows")).alias("of"), (F.count("*") == 1).alias("single")
        ),
        "byte-segments",
    )
    surroundings = stored(contents.groupBy("anchor").agg(F.count("*").alias("surroundings")).where("surroundings > 1"), "open-byte-anchors")
    wanted = contents.join(surroundings, "anchor").groupBy("of.doc_id").agg(
        F.collect_list(F.struct("of.start", "of.windows", "anchor", "single", "surroundings")).alias("found")
    )

    def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches, SLICE):
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["found"], strict=True):
                data = text.encode()
                rows += [(doc_id, *f.values(), data[f["start"] : f["start"] + f["windows"] + length - 1]) for f in found]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "windows", "anchor", "single", "surroundings", "bytes"])

    pieces = stored(
        known.join(wanted, "doc_id").mapInPandas(
            cut_pieces, "doc_id long, start long, windows long, anchor long, single boolean, surroundings long, bytes binary"
        ),
        "byte-pieces",
    )
    # All windows of a repeated anchor are repeated, except those that stand alone.
    lone = _lone_windows(pieces, length).groupBy("doc_id").agg(F.collect_list("start").alias("lone"))
    repeated = segments.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeated"))
    marks = stored(repeated.join(lone, "doc_id", "left"), "repeated-bytes").withColumnRenamed("doc_id", "marked")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            rows = []
            for doc_id, text, repeated, lone in zip(batch["doc_id"], batch["text"], batch["repeated"], batch["lone"], strict=True):
                data = (text or "").encode()
                spans = 0
                kept = data
                if repeated is not None:
                    gone = _covered(len(data), repeated, lone, length)
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return texts.join(marks, texts["doc_id"] == marks["marked"], "left").drop("marked").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _covered(n_bytes: int, repeated: np.ndarray, lone: np.ndarray | None, length: int) -> np.ndarray:
    """Which bytes lie in a window of `repeated` (start, windows) that is not among `lone`."""
    starts = np.zeros(n_bytes + 1, dtype=np.int32)
    for r in repeated:
        starts[r["start"] : r["start"] + r["windows"]] = 1
    if lone is not None:
        starts[lone] = 0
    starts[length:] -= starts[:-length].copy()
    return np.cumsum(starts[:-1]) > 0
