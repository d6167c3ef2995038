"""Language of documents from a bidirectional recurrent network over bytes.

A gated recurrent network reads the bytes of every word forwards and another one backwards.
At each byte both states together give a probability per language. A document's
probabilities are the mean over all its bytes. The states start anew at each word, so a word
gives the same result wherever it stands: each distinct word of a batch is read once, and
whole documents of any length are labelled by looking their words up.

The network is trained in numpy by backpropagation through time on the words of a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
# Longer words are read in pieces of this many bytes.
MAX_BYTES = 24
# Distinct words remembered between batches; beyond this the memory starts afresh.
MAX_REMEMBERED = 400_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


class Direction:
    """One gated recurrent network over the columns of a matrix of bytes."""

    def __init__(self, hidden: int, rng: np.random.Generator) -> None:
        self.hidden = hidden
        self.weights = {
            "inputs": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
            "gates": rng.normal(0, hidden**-0.5, (hidden, 2 * hidden)).astype(np.float32),
            "candidate": rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(np.float32),
        }

    def forward(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, (steps, rows, hidden); `trace` collects what `backward` needs."""
        h, w = self.hidden, self.weights
        state = np.zeros((data.shape[0], h), dtype=np.float32)
        states = np.empty((data.shape[1], data.shape[0], h), dtype=np.float32)
        for t in range(data.shape[1]):
            x = w["inputs"][data[:, t]]
            gates = _sigmoid(x[:, : 2 * h] + state @ w["gates"])
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(x[:, 2 * h :] + (reset * state) @ w["candidate"])
            new = state + update * (candidate - state)
            if trace is not None:
                trace.append((state, update, reset, candidate))
            states[t] = state = new
        return states

    def backward(self, data: np.ndarray, trace: list, above: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given the loss gradient of every state."""
        h, w = self.hidden, self.weights
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        later = np.zeros((data.shape[0], h), dtype=np.float32)
        for t in range(data.shape[1] - 1, -1, -1):
            state, update, reset, candidate = trace[t]
            d = above[t] + later
            d_candidate = d * update * (1 - candidate**2)
            d_reset_state = d_candidate @ w["candidate"].T
            d_gates = np.hstack([d * (candidate - state) * update * (1 - update), d_reset_state * state * reset * (1 - reset)])
            grads["candidate"] += (reset * state).T @ d_candidate
            grads["gates"] += state.T @ d_gates
            np.add.at(grads["inputs"], data[:, t], np.hstack([d_gates, d_candidate]))
            later = d * (1 - update) + d_reset_state * reset + d_gates @ w["gates"].T
        return grads


class LanguageModel:
    """The two directions, and the layer that turns their states into probabilities."""

    def __init__(self, languages: list[str], hidden: int = 10, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(hidden, rng), Direction(hidden, rng)
        self.out = {
            "weights": rng.normal(0, 0.3, (2 * hidden, len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), dtype=np.float32),
        }

    def _positions(self, data: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        ahead, back = traces or (None, None)
        states = np.concatenate([self.ahead.forward(data, ahead), self.back.forward(data[:, ::-1], back)[::-1]], axis=2)
        scores = states @ self.out["weights"] + self.out["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return states, scores / scores.sum(axis=2, keepdims=True)

    def train_step(self, data: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(parameter, gradient) pairs of the cross-entropy at every byte of a batch of words."""
        traces: tuple[list, list] = ([], [])
        states, p = self._positions(data, traces)
        d = (p - target[None]) * (weight / weight.sum() / data.shape[1])[None, :, None].astype(np.float32)
        above = d @ self.out["weights"].T
        h = self.ahead.hidden
        pairs = [(self.out["weights"], np.einsum("tnh,tnl->hl", states, d)), (self.out["bias"], d.sum(axis=(0, 1)))]
        for one, x, trace, part in (
            (self.ahead, data, traces[0], above[:, :, :h]),
            (self.back, data[:, ::-1], traces[1], above[::-1, :, h:]),
        ):
            grads = one.backward(x, trace, part)
            pairs += [(one.weights[k], grads[k]) for k in grads]
        return pairs

    def read(self, words: list[bytes]) -> np.ndarray:
        """For each word of at most MAX_BYTES bytes, the sum of the probabilities at its bytes."""
        sums = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        for length, at in by_length(words).items():
            for i in range(0, len(at), 20_000):
                part = at[i : i + 20_000]
                data = np.frombuffer(b"".join([words[j] for j in part]), dtype=np.uint8).reshape(len(part), length)
                sums[part] = self._positions(data)[1].sum(axis=0)
        return sums


def by_length(words: list[bytes]) -> dict[int, np.ndarray]:
    """The numbers of the words of each length, so that no batch needs padding."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


def pieces(text: str | None) -> list[bytes]:
    """The white-space-separated words of a text; long ones are cut into pieces."""
    words = (text or "").encode().split()
    if words and max(map(len, words)) > MAX_BYTES:
        words = [w[i : i + MAX_BYTES] for w in words for i in range(0, len(w), MAX_BYTES)]
    return words


def fit_language_model(texts: list[str | None], langs: list[str], epochs: int = 6, batch: int = 512, seed: int = 5) -> LanguageModel:
    """Train on whole texts and their languages; without any, nothing can be predicted."""
    if not langs:
        return LanguageModel([])
    languages = sorted(set(langs))
    counts: dict[bytes, Counter] = defaultdict(Counter)
    for text, lang in zip(texts, langs, strict=True):
        for word in pieces(text):
            counts[word][lang] += 1
    words = sorted(counts)
    table = np.array([[counts[w][lang] for lang in languages] for w in words], dtype=np.float32).reshape(len(words), len(languages))
    # Rare languages count as much as frequent ones.
    table /= np.maximum(table.sum(axis=0), 1) / max(table.sum() / len(languages), 1)
    total = table.sum(axis=1)
    target, weight = table / np.maximum(total, 1e-9)[:, None], np.sqrt(total)

    model, rng = LanguageModel(languages), np.random.default_rng(seed)
    groups = by_length(words)
    moments: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    step, steps = 0, epochs * sum(-(-len(g) // batch) for g in groups.values())
    for _ in range(epochs):
        batches = [part for g in groups.values() for part in np.array_split(rng.permutation(g), -(-len(g) // batch))]
        for i in rng.permutation(len(batches)):
            at = batches[i]
            step += 1
            rate = 0.02 * (1 - step / (steps + 1))
            data = np.frombuffer(b"".join([words[j] for j in at]), dtype=np.uint8).reshape(len(at), -1)
            for parameter, gradient in model.train_step(data, target[at], weight[at]):
                first, second = moments.setdefault(id(parameter), (np.zeros_like(parameter), np.zeros_like(parameter)))
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                parameter -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return model


def train_language_model(docs: DataFrame, per_language: int = 150) -> LanguageModel:
    """Learn from about `per_language` whole documents of every language in `docs` (doc_id, text, lang).

    Documents are picked by a hash of doc_id, so reruns learn the same. Rows with a NULL
    doc_id, text or lang are ignored. The driver receives the picked documents only.
    """
    usable = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([])
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    picked = usable.where(place < rates[F.col("lang")]).orderBy("doc_id").toPandas()
    return fit_language_model(picked["text"].tolist(), picked["lang"].tolist())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score), one row per row of `docs`.

    `docs` needs doc_id and text; other columns are ignored. `score` is the mean probability
    of the predicted language over all bytes of all words. A text that is NULL or has no
    letter is `und` with score 0, and so is every text if the model learned no language.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        sums = np.zeros((0, len(model.languages) + 1), dtype=np.float32)
        for batch in batches:
            seen: set[bytes] = set()
            for text in batch["text"]:
                seen.update(pieces(text))
            if len(known) + len(seen) > MAX_REMEMBERED:
                known, sums = {}, sums[:0]
            new = list(seen.difference(known))
            sizes = np.fromiter(map(len, new), dtype=np.float32, count=len(new))
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            sums = np.vstack([sums, np.hstack([model.read(new), sizes[:, None]])])
            rows = []
            for text in batch["text"]:
                if not model.languages or text is None or not LETTER.search(text):
                    rows.append((UNDETERMINED, 0.0))
                    continue
                found = sums[list(map(known.__getitem__, pieces(text)))].sum(axis=0, dtype=np.float64)
                best = int(found[:-1].argmax())
                rows.append((model.languages[best], min(1.0, float(found[best] / found[-1]))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [r[0] for r in rows], "score": [r[1] for r in rows]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double")
