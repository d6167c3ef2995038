"""Corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import bpe, embedding_dedup, exact_dedup, language, line_dedup, mixing, near_dedup, quality, substring_dedup, token_counts
from starforge.llm.queries import repeated_line_runs, vocabulary

SCHEMA = "doc_id long, text string, source string, lang string, run int, digest string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "One two", 4: "one TWO", 5: "x", 6: "<|endoftext|> It's 12"}
    for i in range(7, 60):
        found[i] = "\n".join(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8)))
    for i in range(60, 90):  # copies, near copies and quoted passages
        base = (found[rng.randint(7, 59)] or "").split(" ")
        base[rng.randrange(len(base))] = rng.choice(words)
        found[i] = [" ".join(base), found[7], f"{rng.choice(words)}\n{found[8]}\nend"][i % 3]
    found[90] = "la " * 5000 + "end"
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "", "b", "a"][i % 4] if i % 3 else "big", None, i, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _components(ids, links) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = {r.doc_id: r for r in exact_dedup.mark_copies(docs, keep="largest").collect()}
    assert len(got) == len(texts)
    for t, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want
    kept = exact_dedup.keep_one_copy(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_source_mix(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes: dict = defaultdict(int)
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(names, [3, 1, 2, 3, 1, 2], strict=False))
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} if full else {s: weights[s] * level for s in free}
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    largest = defaultdict(int)
    taken: dict = defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in names)
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] > sum(sizes.values())


def test_near_copies(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + 4]) for j in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words_per_shingle=4).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for j in range(len(words) - 9):
            key = tuple(words[j : j + 10])
            gone |= set(range(j, j + 10)) if key in seen else set()
            seen.add(key)
        want[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(docs, length=10).collect()}
    assert got == want


def test_repeated_lines(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        used = [j for j, x in enumerate(lines) if x.split()]
        gone = set()
        for a in range(len(used)):
            for b in range(a + 1, len(used) + 1):
                run = used[a:b]
                if sum(len(lines[j].split()) for j in run) >= 20:
                    key = tuple(lines[j] for j in run)
                    gone |= set(run) if key in seen else set()
                    seen.add(key)
        want[i] = (0 if texts[i] is None else len(lines), len(gone), "\n".join(x for j, x in enumerate(lines) if j not in gone))
    got = {r.doc_id: (r.n_lines, r.n_removed, r.kept_text) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == want


def test_short_lines_around_a_long_repeated_line(spark):
    passage = "Once more.\n" + "word " * 50 + "\n\nThe end."
    docs = spark.createDataFrame([(i, f"start {i}\n{passage}\nlast {i}") for i in range(4)], "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: f"start 0\n{passage}\nlast 0"} | {i: f"start {i}\n\nlast {i}" for i in range(1, 4)}


def test_short_boilerplate_between_differing_lines(spark, tmp_path):
    rows = [(i, f"start {i}\nSee the terms of use below.\nThank you\nlast {i}") for i in range(4)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in repeated_line_runs(spark, str(tmp_path)).collect()}
    kept = [rows[0][1]] + [f"start {i}\nlast {i}" for i in range(1, 4)]
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(kept)}


def test_token_ids_and_decoding(docs, texts):
    own, library = vocabulary("word_bpe_49k.json"), Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    got = {r.doc_id: r for r in bpe.encode_documents(docs, own).collect()}
    for i, t in texts.items():
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n_tokens == len(ids)
        assert bpe.encoder(own).decode(np.array(ids, dtype="<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_token_counts_after_edits(texts):
    count, rng = token_counts.counter(vocabulary("byte_bpe_50k.tiktoken")), random.Random(1)
    for text in texts.values():
        text = text or ""
        tree = token_counts.TokenTree.of(text, count)
        for _ in range(5):
            text, _ = tree.edit(text, rng.randint(-1, len(text) + 2), rng.choice([0, 1, 40]), rng.choice(["'", "re", "  ", " a b", ""]), count)
            tree = token_counts.TokenTree.from_bytes(tree.to_bytes())
            assert tree.tokens == len(count.encoding.encode_ordinary(text))


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 64))
    rows = [(i, int(i % 12 % 2), (centres[i % 12] + rng.normal(size=64) * 0.15).tolist()) for i in range(300)]
    rows += [(300 + i, 1, rows[1][2]) for i in range(30)]
    odd = [(900, 1, None), (901, 1, []), (902, 1, [0.0] * 64), (903, 1, [float("nan")] * 64), (904, None, rows[0][2]), (905, 1, [None] * 64)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("code", F.lit("x"))
    x = np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[1] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    want = _components([r[0] for r in rows], np.argwhere(np.triu(linked)).tolist())
    got = {r.vec_id: r for r in embedding_dedup.embedding_duplicates(frame).collect()}
    found = sum(got[i].n_links for i in want)
    assert linked.sum() * 0.99 <= found <= linked.sum()
    assert np.mean([got[i].component_id == c for i, c in want.items()]) > 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


def test_language_and_quality_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.where(~held))
    right = language.predict_language(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(held)
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é" * 5000)], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_language(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3

    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rules = quality.train_quality_model(docs, labels.where(~held))
    scored = quality.score_quality(docs, rules).join(labels, "doc_id").where(held)
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    assert quality.keep_good(docs, rules).columns == docs.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert bpe.encode_documents(none, os.path.join(vocabulary("word_bpe_49k.json"))).count() == 0
    assert language.predict_language(none, language.train_language_model(none)).count() == 0
    assert quality.score_quality(none, quality.train_quality_model(none, none.selectExpr("doc_id", "run as quality"))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert embedding_dedup.embedding_duplicates(vectors).count() == 0
