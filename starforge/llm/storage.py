"""Intermediate tables: written once to the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import session
from starforge.operators.joins import join_checked


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet below spark.checkpoint.dir and read back.

    This cuts the lineage, fixes the rows for every later reader, and survives the
    loss of an executor.
    """
    path = session.new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_key(docs: DataFrame) -> Column:
    """A number per document row that tells apart rows with different texts or ids, NULL ids included."""
    return F.xxhash64(docs["doc_id"], F.sha2(F.coalesce(docs["text"], F.lit("")), 256))


def without(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of `docs` whose `row_key` is not in `decided` (key, spare), and one row of each key to spare.

    The keys are broadcast if there are few enough, so that texts need not move.
    """
    decided = stored(decided, "decided-documents")
    rest = join_checked(docs, decided, lambda a, b: row_key(a) == b["key"], "left_anti")
    spared = decided.where("spare")
    if spared.isEmpty():
        return rest
    repeated = join_checked(docs, spared, lambda a, b: row_key(a) == b["key"], "left_semi")
    one = repeated.select(row_key(repeated).alias("key"), F.struct("*").alias("row")).dropDuplicates(["key"])
    return rest.unionByName(one.select("row.*"))
