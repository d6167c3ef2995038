"""From raw documents to training tokens, in five stages.

Low-quality documents go, then exact copies, then near copies; the sources are mixed to
their target sizes, and the mix is encoded. Each stage takes the documents its predecessor
kept. `run` writes every stage's result to the shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import bpe, exact_dedup, mixing, near_dedup, quality
from starforge.llm.queries import vocabulary
from starforge.llm.storage import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the rules learned from the folder's labels do not reject."""
    return quality.keep_good(docs, quality.train_quality_model(docs, table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word shingles."""
    return near_dedup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
