"""The operators applied to a folder of tables, each reduced to one row per document or vector.

Texts, ids and spans are returned as digests, so results stay small and comparable.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bpe, embedding_dedup, exact_dedup, language, line_dedup, mixing, near_dedup, periodic_runs, quality, source_divergence, substring_dedup, suffix_dedup
from starforge.llm.storage import table

# Repeated runs of lines with fewer words stay, such as a lone "Thank you".
LEAST_LINE_WORDS = 5

# DuckDB; what `exact_copies` returns.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Which of `folds` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many go as repeated runs, and a digest of what stays."""
    cleaned = line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents"), LEAST_LINE_WORDS)
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(_fold(4) != 2))
    return language.predict_language(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal labels at a cosine of 0.93 or more."""
    return embedding_dedup.embedding_duplicates(table(spark, tables_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count of each document and digests of its token ids and of the decoded text."""
    return bpe.round_trip_digests(table(spark, tables_dir, "documents"), vocabulary_file or vocabulary("word_bpe_49k.json"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), words_per_shingle=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = quality.train_quality_model(docs, table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return quality.score_quality(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many go as repeats of twenty words or more, and a digest of the rest."""
    cleaned = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest doc_id of each stays."""
    return exact_dedup.mark_copies(table(spark, tables_dir, "documents"), keep="largest")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: how many, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"].cast("string"), F.lit("\n")))))
    found = periodic_runs.collapse_periodic_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.source_divergence(table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document, how many go in strings of 200 that occur more than once, and a digest of the rest."""
    cleaned = suffix_dedup.remove_repeated_bytes(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
