"""Periodic runs, repeated byte strings and source differences against brute-force versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starforge.llm import periodic_runs, source_divergence, suffix_dedup
from starforge.llm.suffix_array import repeated_prefixes

SCHEMA = "doc_id long, text string, source string, lang string, n_runs int, kept string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, s, l, i, "own") for i, t, s, l in rows], SCHEMA).repartition(4)


def _runs(words):
    """Every (start, period, length), by comparing all words at all lags."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = lag
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            if i - begin + lag >= max(12, 2 * lag):
                found.setdefault((begin - lag, i - begin + lag), lag)
            i += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_periodic_runs(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \n", 3: "la " * 3000, 4: "a b a b c " * 9}
    for i in range(5, 60):
        words = [rng.choice("abcdefghijk"[: rng.choice([2, 3, 11])]) for _ in range(rng.choice([11, 12, 40, 200]))]
        start, period = rng.randrange(len(words)), rng.randint(1, 30)
        texts[i] = "\t".join(w if j < start else words[start + (j - start) % period] if start + period < len(words) else w for j, w in enumerate(words))
    rows = [(i, t, None, None) for i, t in texts.items()] + [(4, texts[4], None, None)]
    got = periodic_runs.collapse_periodic_runs(_frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r.doc_id] or "").split()
        want = _runs(words) if r.doc_id != 3 else [(0, 1, 3000)]
        assert [(x.start, x.period, x.length) for x in r.runs] == want
        gone = {j for start, period, length in want for j in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for j, w in enumerate(words) if j not in gone)


@pytest.mark.parametrize("most_surroundings", [8000, 1])
def test_repeated_byte_strings(spark, monkeypatch, most_surroundings):
    monkeypatch.setattr(suffix_dedup, "MOST_SURROUNDINGS", most_surroundings)
    monkeypatch.setattr(suffix_dedup, "PART_SEGMENTS", 3)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdeéß \n") for _ in range(n))
    passage, texts = text(400), {0: None, 1: "", 2: "short", 3: "x" * 900, 4: "ab" * 300}
    for i in range(5, 40):
        a, b = sorted(rng.sample(range(len(passage)), 2))
        texts[i] = text(rng.randrange(300)) + passage[a:b] + text(rng.randrange(300)) + (passage if i % 4 == 0 else "")
    texts[40] = texts[39]
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[j : j + 200] for d in data.values() for j in range(len(d) - 199))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(_frame(spark, [(i, t, None, None) for i, t in texts.items()])).collect()}
    assert got.keys() == data.keys()
    for i, d in data.items():
        gone = np.zeros(len(d), dtype=bool)
        for j in range(len(d) - 199):
            if seen[d[j : j + 200]] > 1:
                gone[j : j + 200] = True
        kept = bytes(np.frombuffer(d, dtype=np.uint8)[~gone])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(d), int(gone.sum()), spans, kept)


def test_suffix_order_finds_repeats_of_any_length():
    rng = np.random.default_rng(7)
    for _ in range(60):
        text = rng.integers(0, rng.integers(1, 4), rng.integers(50, 150)).astype(np.uint8)
        length = int(rng.integers(1, 45))
        starts = np.flatnonzero(rng.random(len(text) - length + 1) < 0.7)
        seen = Counter(bytes(text[i : i + length]) for i in starts)
        assert repeated_prefixes(text, starts, length).tolist() == [seen[bytes(text[i : i + length])] > 1 for i in starts]


def test_source_divergence(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 8)
    rng = random.Random(8)
    vocabulary = ["the", "Über", "x y", *("".join(rng.choices("abcdé", k=3)) for _ in range(40))]
    rows = [(0, None, None, None), (1, "", "empty", "en"), (2, "12 !", None, "xx"), (3, "one", "alone", "yy")]
    for i in range(4, 300):
        text = rng.choice(" ,7\n").join(rng.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=rng.randint(0, 20)))
        rows.append((i, text.upper() if i % 5 == 0 and text.isascii() else text, rng.choice(["a", "b", "é", None]), rng.choice(["en", "de"])))
    found = {tuple(r) for r in source_divergence.source_divergence(_frame(spark, rows), least_docs=30, top_terms=5).collect()}

    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, source, lang in rows:
        terms = "".join(c.lower() if c.isascii() and c.isalpha() else c if not c.isascii() else " " for c in text or "").split(" ")
        terms = [t for t in terms if t]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    want = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in holders[lang].items() if n >= 30]
        sources = [s for one, s in counts if one == lang]

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, 5)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                want |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    assert found == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.collapse_periodic_runs(none).count() == 0
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
