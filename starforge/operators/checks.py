"""Table checks that gate publishing: existence, rows, columns, NULLs and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import table_exists


class CheckFailed(ValueError):
    """A batch failed a check and must not be published."""


def has_columns(df: DataFrame, expected) -> bool:
    """All expected columns are present; extra columns and column order do not matter."""
    return all(c in df.columns for c in expected)


def null_counts(df: DataFrame, columns) -> DataFrame:
    """One row per column: column_name, null_rows and the table's row count, in one pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    )
    return counts.select(pairs.alias("p"), "_rows").select(
        "p.column_name", F.col("p.null_rows").cast("bigint").alias("null_rows"), F.col("_rows").cast("bigint").alias("rows")
    )


def require_not_null(df: DataFrame, columns) -> None:
    """Raise CheckFailed when any of `columns` holds a NULL."""
    bad = [r["column_name"] for r in null_counts(df, columns).collect() if r["null_rows"]]
    if bad:
        raise CheckFailed(f"NULLs in mandatory columns: {', '.join(bad)}")


def require_unique(df: DataFrame, key) -> None:
    """Raise CheckFailed when a key is NULL in any part or repeated."""
    key = list(key)
    any_null = F.col(key[0]).isNull()
    for k in key[1:]:
        any_null = any_null | F.col(k).isNull()
    # One pass finds both.
    wrong = df.groupBy(*key).count().where(any_null | (F.col("count") > 1)).select(any_null.alias("null")).first()
    if wrong:
        raise CheckFailed(f"{'NULL' if wrong['null'] else 'repeated'} key in ({', '.join(key)})")


def publish_if_valid(spark: SparkSession, source: str, target: str, expected_columns) -> str:
    """Copy a table to its published location if it exists, has rows and has its columns.

    Returns 'saved', 'missing', 'empty', 'bad_columns' or 'failed'; a failure is
    reported, never raised, so the caller can go on with other tables.
    """
    try:
        if not table_exists(spark, source):
            return "missing"
        df = spark.read.parquet(source)
        if df.isEmpty():
            return "empty"
        if not has_columns(df, expected_columns):
            return "bad_columns"
        df.write.mode("overwrite").parquet(target)
        return "saved"
    except Exception:
        # Any read or write error becomes the table's status.
        return "failed"
