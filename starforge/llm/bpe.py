"""Byte-pair encoding of whole texts with a pair occurrence index.

Tasks encode the distinct words of their batch together. All words lie in one array of
symbols, and an index maps every adjacent pair that has a merge to all its positions.
The ranks present are applied in ascending order: one array operation merges a pair at
all its positions, and the neighbours' entries move to their new pairs. Each distinct
white-space-separated piece of text is encoded once per batch and looked up after that.

The vocabulary file is in the JSON format of the `tokenizers` library: a BPE model with
word-end suffixes over byte symbols, lower-cased NFC text, and special tokens that are
recognised in raw text.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starforge.llm.words import sliced

# Words within a piece of Latin text that has no white space, after lower-casing.
LATIN = regex.compile(r"[\x00-\u02ff]*")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() also splits at these four control characters, which are no white space here.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Pieces remembered between batches; beyond this the memory starts afresh.
MAX_REMEMBERED = 200_000
# Characters of text encoded together.
SLICE = 2_000_000
# The same two figures where the token ids themselves are returned, as those take memory too.
MAX_REMEMBERED_WITH_IDS = 100_000
SLICE_WITH_IDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, vocabulary_file: str, max_remembered: int = MAX_REMEMBERED) -> None:
        self.max_remembered = max_remembered
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        library = Tokenizer.from_file(vocabulary_file)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.tokens = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        self.size = len(self.tokens)
        symbols = byte_symbols()
        self.to_bytes = {ord(c): b for b, c in enumerate(symbols)}
        self.inner = np.array([vocab[c] for c in symbols], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in symbols], dtype=np.int64)

        self.left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        # Ascending ranks over all words at once equal the order within each word only if
        # a token is always made before the merges that use it.
        made = np.full(self.size, -1, dtype=np.int64)
        made[self.merged] = np.arange(len(merges))
        if len(set(self.merged.tolist())) < len(merges) or (
            np.maximum(made[self.left], made[self.right]) >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = self.left * self.size + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.remembered: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 where it has no merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.by_key[at], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        n = len(data)
        # Position n stands for "nothing": the neighbour beyond either end of a word.
        symbol = np.append(self.inner[data], -1)
        symbol[ends - 1] = self.last[data[ends - 1]]
        after = np.arange(1, n + 2)
        after[ends - 1] = n
        before = np.arange(-1, n)
        before[ends - lengths] = n

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            ranks = self._ranks(symbol[positions], symbol[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, part in zip(ranks[np.append(0, cuts)].tolist(), np.split(positions, cuts), strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(part)

        after = np.append(after[:n], n)
        before = np.append(before[:n], n)
        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            at = np.unique(np.concatenate(index.pop(rank)))
            a, b = self.left[rank], self.right[rank]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b and len(at) > 1:
                # In a run such as "aaa" only every second pair can merge, from the left.
                place = np.arange(len(at))
                starts = np.append(True, after[at[:-1]] != at[1:])
                at = at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.merged[rank]
            symbol[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            before[n], after[n], symbol[n] = n, n, -1
            enter(np.unique(np.concatenate([at, before[at]])))

        kept = symbol[:n] >= 0
        counts = np.add.reduceat(kept, ends - lengths, dtype=np.int64)
        ids = symbol[:n][kept].astype("<u4").tobytes()
        stops = np.cumsum(counts) * 4
        return [ids[i:j] for i, j in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]

    def _words(self, piece: str) -> list[bytes]:
        if LATIN.fullmatch(piece):
            return [w.encode() for w in WORDS.findall(unicodedata.normalize("NFC", piece).lower())]
        # Character classes of other scripts differ between Unicode versions: the library decides.
        words = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(piece))
        return [w.translate(self.to_bytes).encode("latin-1") for w, _ in words]

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remember the ids of pieces of raw text without white space."""
        split = {p: self._words(p) for p in pieces}
        words = list({w for ws in split.values() for w in ws})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        self.remembered.update((p, b"".join(map(ids.__getitem__, ws))) for p, ws in split.items())

    def _parts(self, text: str) -> Iterator[tuple[list[str], bytes]]:
        """The white-space-separated pieces up to each special token, with that token's id."""
        at = 0
        for m in self.special_pattern.finditer(text):
            yield self._pieces(text[at : m.start()]), self.special[m[0]].to_bytes(4, "little")
            at = m.end()
        yield self._pieces(text[at:] if at else text), b""

    @staticmethod
    def _pieces(text: str) -> list[str]:
        return [p for p in SPACE.split(text) if p] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        new: set[str] = set()
        for text in texts:
            for pieces, _ in self._parts(text):
                new.update(pieces)
        if len(self.remembered) + len(new) > self.max_remembered:
            self.remembered.clear()
        self._learn(new.difference(self.remembered))
        known = self.remembered.__getitem__
        return [b"".join(b"".join(map(known, pieces)) + special for pieces, special in self._parts(t)) for t in texts]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, separated by spaces; the vocabulary has no decoder that joins words."""
        return " ".join(self.tokens[np.frombuffer(ids, dtype="<u4")].tolist())


@lru_cache(maxsize=1)
def encoder(vocabulary_file: str, max_remembered: int = MAX_REMEMBERED) -> WordEncoder:
    """One encoder per Python worker, kept between batches and tasks."""
    return WordEncoder(vocabulary_file, max_remembered)


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, n_tokens long, ids array<int>), one row per row of `docs`.

    `docs` needs doc_id and text; other columns are ignored. A NULL text counts as empty
    and gives no tokens. `vocabulary_file` must exist on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches, SLICE_WITH_IDS):
            own = encoder(vocabulary_file, MAX_REMEMBERED_WITH_IDS)
            ids = [np.frombuffer(x, dtype="<u4").astype(np.int32) for x in own.encode(batch["text"].fillna("").tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": list(map(len, ids)), "ids": ids})

    return docs.select("doc_id", "text").mapInPandas(run, _schema(docs, "n_tokens long, ids array<int>"))


def round_trip_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of their decoding.

    Ids are digested as little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    Inputs are treated as by `encode_documents`.
    """
    from hashlib import sha256

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches, SLICE):
            own = encoder(vocabulary_file)
            ids = own.encode(batch["text"].fillna("").tolist())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": [len(x) // 4 for x in ids],
                    "ids_sha256": [sha256(x).hexdigest() for x in ids],
                    "decoded_sha256": [sha256(own.decode(x).encode()).hexdigest() for x in ids],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(run, _schema(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string"))


def _schema(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {rest}"
