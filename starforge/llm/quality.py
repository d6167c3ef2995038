"""Document quality from a sparse ensemble of rules.

Small trees grown on resampled rows propose rules: every path from a root to a node is a
conjunction of comparisons on text statistics. A logistic regression with an L1 penalty
weighs all rules and sets most weights to zero. What is left is a short, readable list,
which is compiled into one Spark column expression, so scoring is plain arithmetic on the
statistics of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
STATISTICS = [
    "words", "mean_word_length", "symbol_share", "upper_share", "digit_share", "repeated_next_word", "distinct_words", "distinct_lines",
]


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS for one text; a text without words has only zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    lines = data.split(b"\n")
    size = sum(map(len, words))
    return (
        float(len(words)),
        size / len(words),
        (len(data) - len(data.translate(None, SYMBOLS))) / size,
        (len(data) - len(data.translate(None, bytes(range(65, 91))))) / size,
        (len(data) - len(data.translate(None, b"0123456789"))) / size,
        sum(map(eq, words, words[1:])) / len(words),
        len(set(words)) / len(words),
        len(set(lines)) / len(lines),
    )


def with_statistics(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of `docs` (which has a text column) and the statistics of each whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([text_statistics(t) for t in batch["text"]], columns=STATISTICS, index=batch.index, dtype=float)
            yield pd.concat([batch[columns], found], axis=1)

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns]
    return docs.select(*columns, "text").mapInPandas(run, ", ".join(kinds + [f"{s} double" for s in STATISTICS]))


# A rule is a conjunction of (statistic number, is above, threshold).
Rule = tuple[tuple[int, bool, float], ...]


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, i] > t) == above for i, above, t in rule])


def _grow(x: np.ndarray, y: np.ndarray, depth: int, least: int, path: Rule, rng: np.random.Generator) -> list[Rule]:
    """The rules of all nodes below one node of a tree that lowers the variance of `y`."""
    if not depth or len(y) < 2 * least or y.min() == y.max():
        return []
    best: tuple[float, int, float] | None = None
    for i in rng.choice(x.shape[1], size=(x.shape[1] + 1) // 2, replace=False):
        for t in np.unique(np.quantile(x[:, i], np.linspace(0.02, 0.98, 25))):
            above = x[:, i] > t
            n = int(above.sum())
            if least <= n <= len(y) - least:
                gain = n * (len(y) - n) / len(y) * (y[above].mean() - y[~above].mean()) ** 2
                if best is None or gain > best[0]:
                    best = gain, int(i), float(t)
    if best is None:
        return []
    _, i, t = best
    rules: list[Rule] = []
    for above in (False, True):
        rows = (x[:, i] > t) == above
        rule = (*path, (i, above, t))
        rules += [rule, *_grow(x[rows], y[rows], depth - 1, least, rule, rng)]
    return rules


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _lasso(r: np.ndarray, y: np.ndarray, penalty: float, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Intercept and L1-penalised logistic weights, by accelerated proximal gradient steps.

    Few combinations of rules occur, so each enters once, with its numbers of texts and of good texts.
    """
    _, first, place = np.unique(np.packbits(r > 0, axis=1), axis=0, return_index=True, return_inverse=True)
    texts, good = np.bincount(place.ravel()), np.bincount(place.ravel(), weights=y)
    data = np.hstack([np.ones((len(first), 1)), r[first]])
    rate = 4 * len(y) / np.linalg.norm(data * np.sqrt(texts)[:, None], 2) ** 2
    w = ahead = np.zeros(data.shape[1])
    for k in range(1, steps):
        moved = ahead - rate * data.T @ (texts * _sigmoid(data @ ahead) - good) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new[0] = moved[0]
        w, ahead = new, new + (k - 1) / (k + 2) * (new - w)
    return float(w[0]), w[1:]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a text scores sigmoid(intercept + weights of the rules that hold)."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of good quality as an expression over the STATISTICS columns."""
        terms = []
        for rule, weight in self.rules:
            tests = [F.col(STATISTICS[i]) > t if above else F.col(STATISTICS[i]) <= t for i, above, t in rule]
            terms.append(F.when(reduce(and_, tests), F.lit(weight)).otherwise(F.lit(0.0)))
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """One line per rule, the heaviest first."""
        lines = [
            (w, " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {t:.4g}" for i, above, t in rule)) for rule, w in self.rules
        ]
        return [f"{w:+.3f} if {text}" for w, text in sorted(lines, key=lambda x: -abs(x[0]))]


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 1e-3, seed: int = 7) -> RuleModel:
    """Fit to statistics `x` (one row per text) and labels `y` (1 good, 0 bad).

    Without any label every text scores 0.5; with one kind of label, near 1 or near 0.
    """
    if not len(y):
        return RuleModel(0.0, ())
    if y.min() == y.max():
        return RuleModel(5.0 if y[0] else -5.0, ())
    rng = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        rows = rng.integers(0, len(y), size=min(len(y), 4000))
        rules.update(dict.fromkeys(_grow(x[rows], y[rows], depth, max(5, len(rows) // 200), (), rng)))
    # Rules that hold for the same rows are one rule.
    distinct = {_holds(rule, x).tobytes(): rule for rule in sorted(rules, key=len, reverse=True)}
    held = np.array([_holds(rule, x) for rule in distinct.values()], dtype=float).reshape(len(distinct), len(y)).T
    intercept, weights = _lasso(held, y.astype(float), penalty)
    return RuleModel(intercept, tuple((r, float(w)) for r, w in zip(distinct.values(), weights, strict=True) if abs(w) > 1e-6))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> RuleModel:
    """Learn from the texts of at most `max_rows` rows of `labels` (doc_id, quality), picked by a hash of doc_id.

    Rows with a NULL doc_id or quality are ignored.
    """
    usable = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("labelled"), "quality")
    picked = usable.orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows)
    # At most max_rows pairs of numbers are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
    rows = with_statistics(texts, ["doc_id", "quality"]).orderBy("doc_id").toPandas()
    return fit_rules(rows[STATISTICS].to_numpy(), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted), one row per row of `docs`; predicted is 1 from `threshold` on.

    `docs` needs doc_id and text; other columns are ignored. A NULL or empty text is scored
    by its statistics, which are all zero.
    """
    scored = with_statistics(docs, ["doc_id"]).select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` that score at least `threshold`, with the columns of `docs`.

    The score is computed beside each row, so nothing is joined or shuffled.
    """

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype=float)

    columns = [docs[c] for c in docs.columns]
    found = docs.select(F.struct(*columns).alias("_row"), statistics(docs["text"]).alias("_statistics"))
    return found.select("_row", "_statistics.*").where(model.score() >= threshold).select("_row.*")
