"""The stages that filter documents, and all stages in a row. The texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starforge.llm import exact_dedup, mixing, near_dedup

SCHEMA = "doc_id long, text string, source string"


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.mark.parametrize("stage", [exact_dedup.keep_one_copy, near_dedup.keep_one_of_each])
def test_shared_repeated_and_missing_ids(spark, stage):
    rows = [
        (1, _text(1), "a"),
        (2, _text(1), "a"),  # a copy whose id also has a text of its own
        (2, _text(2), "a"),
        (None, _text(3), "a"),
        (None, _text(3), "a"),
        (3, _text(3), "b"),
        (None, _text(4), "a"),  # copies without any id
        (None, _text(4), "b"),
        (5, _text(5), "a"),  # a row repeated whole
        (5, _text(5), "a"),
        (None, _text(6), None),
        (6, None, None),
    ]
    kept = stage(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(r.text or "" for r in kept.collect()) == sorted([_text(i) for i in range(1, 7)] + [""])


def test_near_copies_with_shared_ids(spark):
    near = _text(1, 200) + " end"
    rows = [(1, _text(1, 200), "a"), (2, near, "a"), (2, _text(2), "a"), (None, _text(7), "a")]
    kept = {r.text for r in near_dedup.keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(kept) == 3 and {_text(2), _text(7)} < kept


def test_near_copies_refuse_text_ids(spark):
    with pytest.raises(TypeError, match="integer"):
        near_dedup.near_duplicates(spark.createDataFrame([("a", "b")], "doc_id string, text string"))


def test_mix_keeps_every_column(spark):
    docs = spark.createDataFrame([(i, "word " * 9, "a", i) for i in range(20)], SCHEMA + ", _copy int")
    assert mixing.take_mix(docs).columns == docs.columns


def test_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids"]
    rows = tokens.collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    assert all(r.n_tokens == len(r.ids) for r in rows)
    assert len({r.doc_id for r in rows}) > docs.count() / 2
