"""Remove repeated passages by compacting the De Bruijn graph of all texts.

Every window of `length` consecutive words is an edge between its first and its last
`length - 1` words. A passage that occurs twice is a path of edges that occur twice.
Edges are compacted before anything is compared: among the short word sequences inside a
window, the one with the smallest hash is its anchor, and consecutive windows with the
same anchor form one path segment. Equal windows always have equal anchors, so:

1. anchors that occur once in the corpus are dropped, and with them most of the text;
2. segments with the same anchor and content are one path, known by its first occurrence.
   If an anchor has a single such path, nothing branches there: all later occurrences are
   repeats as a whole;
3. where paths branch, only the first occurrence of each path is read again, and its
   single edges are compared.

The source coordinates of the first occurrences then tell which words of each document
stay. Tasks only exchange hashes and coordinates, except that the texts are dealt out by
document to meet them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.words import mixed, sequence_hashes, sliced, word_hashes

ANCHOR_WORDS = 6


def _lowest(x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every `width` consecutive values, and the place of the first such value."""
    value, place, covered = x, np.arange(len(x)), 1
    while covered < width:
        step = min(covered, width - covered)
        later = value[step:] < value[:-step]
        value = np.where(later, value[step:], value[:-step])
        place = np.where(later, place[step:], place[:-step])
        covered += step
    return value, place


def path_segments(texts: list[str | None], length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text number, first window, windows, anchor and content hash."""
    words, begins = word_hashes(texts)
    windows = np.maximum(np.diff(begins) - length + 1, 0)
    if not windows.sum():
        return {k: np.zeros(0, dtype=np.int64) for k in ("text", "start", "windows", "anchor", "content")}
    text = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[text] + start
    anchor, place = _lowest(sequence_hashes(words, ANCHOR_WORDS, seed=20), length - ANCHOR_WORDS + 1)
    edges = sequence_hashes(words, length, seed=21)
    first = np.flatnonzero(np.append(True, (place[at[1:]] != place[at[:-1]]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(at)) - 1
    # The first and last window overlap, so together they fix all words of the segment.
    content = mixed(edges[at[first]] * np.uint64(3) + mixed(edges[at[last]]) + (last - first).astype(np.uint64))
    return {
        "text": text[first],
        "start": start[first],
        "windows": last - first + 1,
        "anchor": anchor[at[first]].view(np.int64),
        "content": content.view(np.int64),
    }


def _segments(docs: DataFrame, length: int, columns: list[str]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            found = path_segments(batch["text"].tolist(), length)
            found["doc_id"] = batch["doc_id"].to_numpy()[found["text"]]
            yield pd.DataFrame({c: found[c] for c in columns})

    return docs.mapInPandas(run, ", ".join(f"{c} long" for c in columns))


def _span(start: str = "start", windows: str = "windows") -> F.Column:
    """A run of windows in one number; at most 255 windows share an anchor."""
    return F.shiftleft(start, 8) + F.col(windows)


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text), one row per row of `docs`.

    `docs` needs doc_id (a unique integer) and text; other columns are ignored. A word goes
    if a window of `length` words around it also starts earlier: in a document with a smaller
    doc_id, or further up in the same one. Windows are judged on the input, not on what is
    left. Words are split at ASCII white space and the kept ones joined by one space. A NULL
    or empty text has no words and gives an empty text. Rows with a NULL doc_id stay whole and
    their windows do not count.
    """
    if not ANCHOR_WORDS < length <= 255:
        raise ValueError(f"length must be over {ANCHOR_WORDS} and at most 255")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null")
    # Stored, so that the join can split an anchor with very many segments over several tasks.
    anchors = stored(
        _segments(known, length, ["anchor"]).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors"
    )
    columns = ["doc_id", "start", "windows", "anchor", "content"]
    segments = stored(
        _segments(known, length, columns).join(anchors, "anchor", "left_semi").select("doc_id", _span().alias("span"), "anchor", "content"),
        "repeated-anchors",
    )

    paths = stored(
        segments.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "span")).alias("first")).select("anchor", "first.*"),
        "compact-paths",
    )
    branching = paths.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    whole = paths.join(branching, "anchor", "left_anti").select("doc_id", "span")
    forks = paths.join(branching, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("span", "anchor")).alias("forks"))

    def read_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            words, begins = word_hashes(batch["text"].tolist())
            edges = sequence_hashes(words, length, seed=21).view(np.int64)
            lists = [(doc_id, begin, f["span"], f["anchor"]) for doc_id, begin, found in zip(batch["doc_id"], begins.tolist(), batch["forks"], strict=False) for f in found]
            doc_id, begin, span, anchor = np.array(lists, dtype=np.int64).T
            windows = span & 255
            inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            start = np.repeat(span >> 8, windows) + inside
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(doc_id, windows),
                    "start": start,
                    "anchor": np.repeat(anchor, windows),
                    "edge": edges[np.repeat(begin, windows) + start],
                }
            )

    edges = known.join(forks, "doc_id").mapInPandas(read_edges, "doc_id long, start long, anchor long, edge long")
    singles = edges.groupBy("anchor", "edge").agg(F.min(F.struct("doc_id", "start")).alias("first")).select(
        "first.doc_id", (F.shiftleft("first.start", 8) + 1).alias("span")
    )

    # Everything on a repeated anchor goes, except the first occurrences.
    found = segments.groupBy("doc_id").agg(F.collect_list("span").alias("repeated"))
    spared = whole.unionByName(singles).groupBy("doc_id").agg(F.collect_list("span").alias("spared"))
    marks = stored(found.join(spared, "doc_id", "left"), "repeated-windows").withColumnRenamed("doc_id", "marked")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            rows = []
            for doc_id, text, repeated, spared in zip(batch["doc_id"], batch["text"], batch["repeated"], batch["spared"], strict=True):
                words = (text or "").encode().split()
                kept = words
                if repeated is not None:
                    gone = _covered(len(words), repeated, spared, length)
                    kept = list(compress(words, ~gone))
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"]).astype({"doc_id": "Int64"})

    return texts.join(marks, texts["doc_id"] == marks["marked"], "left").drop("marked").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def _covered(n_words: int, repeated: np.ndarray, spared: np.ndarray | None, length: int) -> np.ndarray:
    """Which words lie in a window that is repeated and not spared."""

    def windows(spans: np.ndarray) -> np.ndarray:
        change = np.zeros(n_words + 1, dtype=np.int64)
        np.add.at(change, spans >> 8, 1)
        np.add.at(change, (spans >> 8) + (spans & 255), -1)
        return np.cumsum(change[:-1]) > 0

    repeats = windows(repeated)
    if spared is not None:
        repeats &= ~windows(spared)
    starts = np.flatnonzero(repeats)
    change = np.zeros(n_words + 1, dtype=np.int64)
    change[starts] += 1
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0
