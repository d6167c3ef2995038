"""Token counts of documents that follow edits without encoding whole texts again.

A byte-level vocabulary encodes each pre-token (a word with its leading space, a number, a
run of symbols or of white space) on its own. Every document keeps a segment tree: a leaf
stands for a block of pre-tokens and holds its characters and tokens, an inner node the sums
of both halves. An edit descends the tree to the block it touches, splits the text again
from a little before it until the old block borders fit, encodes that region, and updates
the sums above it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PRE_TOKEN = regex.compile(PATTERN)
# Pre-tokens per leaf when a tree is built.
LEAF = 64
# A pre-token that ends this many characters before an edit cannot depend on it: a match
# looks ahead by two characters at most.
CONTEXT = 3
MAX_REMEMBERED = 400_000


class PreTokenCounter:
    """Tokens per pre-token for one vocabulary file of base64 tokens and their ranks."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding(os.path.basename(ranks_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def __call__(self, pre_tokens: list[str]) -> list[int]:
        new = set(pre_tokens).difference(self.known)
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known.clear()
            new = set(pre_tokens)
        self.known.update((p, len(self.encoding.encode_ordinary(p))) for p in new)
        return list(map(self.known.__getitem__, pre_tokens))


@lru_cache(maxsize=1)
def counter(ranks_file: str) -> PreTokenCounter:
    """One counter per Python worker."""
    return PreTokenCounter(ranks_file)


class TokenTree:
    """Sums of characters and tokens over the blocks of one text.

    `sums[:, 1]` is the whole text, node i has the halves 2i and 2i + 1, and the leaves fill
    the second half of the array.
    """

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums
        self.leaves = sums.shape[1] // 2

    @classmethod
    def of(cls, text: str, count: PreTokenCounter) -> TokenTree:
        pieces = PRE_TOKEN.findall(text)
        starts = np.arange(0, len(pieces), LEAF)
        leaves = 1 << max(0, int(len(starts) - 1).bit_length())
        sums = np.zeros((2, 2 * leaves), dtype=np.int64)
        if pieces:
            sums[0, leaves : leaves + len(starts)] = np.add.reduceat(np.fromiter(map(len, pieces), np.int64, len(pieces)), starts)
            sums[1, leaves : leaves + len(starts)] = np.add.reduceat(np.array(count(pieces), dtype=np.int64), starts)
        tree = cls(sums)
        tree._update(leaves, 2 * leaves - 1)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        leaves = np.frombuffer(data, dtype="<i4").astype(np.int64).reshape(2, -1)
        tree = cls(np.hstack([np.zeros_like(leaves), leaves]))
        tree._update(tree.leaves, 2 * tree.leaves - 1)
        return tree

    def to_bytes(self) -> bytes:
        """The leaves only; the sums above them follow."""
        return self.sums[:, self.leaves :].astype("<i4").tobytes()

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _update(self, low: int, high: int) -> None:
        """Add up the nodes above the leaves from `low` to `high`."""
        while low > 1:
            low, high = low // 2, high // 2
            nodes = np.arange(low, high + 1)
            self.sums[:, nodes] = self.sums[:, 2 * nodes] + self.sums[:, 2 * nodes + 1]

    def _block_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at `place`, and where its block begins."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= begin + self.sums[0, node] and self.sums[0, node + 1]:
                begin += int(self.sums[0, node])
                node += 1
        return node, begin

    def edit(self, text: str, start: int, removed: int, added: str, count: PreTokenCounter) -> tuple[str, int]:
        """Replace `removed` characters from `start` on; returns the new text and the pre-tokens encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        new = text[:start] + added + text[end:]
        first, begin = self._block_at(max(0, start - CONTEXT))
        last, border = first, begin + int(self.sums[0, first])
        shift = len(new) - len(text)
        pieces = []
        for match in PRE_TOKEN.finditer(new, begin):
            pieces.append(match[0])
            # Borders that the new split has passed, or that lie within the edit, are gone.
            while last < 2 * self.leaves - 1 and (border < end or border + shift < match.end()):
                last += 1
                border += int(self.sums[0, last])
            if border >= end and border + shift == match.end():
                break
        else:
            last = 2 * self.leaves - 1
        self.sums[:, first : last + 1] = 0
        self.sums[:, first] = sum(map(len, pieces)), sum(count(pieces))
        self._update(first, last)
        return new, len(pieces)


def token_tree(text: Column | str, ranks_file: str) -> Column:
    """struct<n_tokens long, tree binary> of each whole text; a NULL text counts as empty."""

    @F.pandas_udf("n_tokens long, tree binary")
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.of(t or "", counter(ranks_file)) for t in texts]
        return pd.DataFrame({"n_tokens": [t.tokens for t in trees], "tree": [t.to_bytes() for t in trees]})

    return build(text)


def count_after_edits(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, n_tokens, pre_tokens_encoded, tree, edited_text) after each document's edits.

    `docs` needs doc_id, text, tree (from `token_tree` of that text) and edits, an array of
    (start, removed, added): at character `start` of the text as earlier edits left it,
    `removed` characters give way to `added`. Places beyond the text mean its end. NULL edits
    change nothing, NULL numbers are 0 and a NULL `added` is empty; a NULL text counts as empty. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, data, edits in zip(batch["doc_id"], batch["text"], batch["tree"], batch["edits"], strict=True):
                tree, text, encoded = TokenTree.from_bytes(data), text or "", 0
                for e in edits if edits is not None else ():
                    text, n = tree.edit(text, int(e["start"] or 0), int(e["removed"] or 0), e["added"] or "", counter(ranks_file))
                    encoded += n
                rows.append((doc_id, tree.tokens, encoded, tree.to_bytes(), text))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "pre_tokens_encoded", "tree", "edited_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, pre_tokens_encoded long, tree binary, edited_text string"
    return docs.select("doc_id", "text", "tree", "edits").mapInPandas(run, schema)
