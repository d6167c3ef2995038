"""Reading and writing warehouse tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starforge import session


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table folder exists and can be listed."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path`, or an empty frame with `schema` when it does not exist.

    Only a missing table counts as empty; any other read error propagates.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a table; with partition columns only the partitions written are replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def add_files(spark: SparkSession, source: str, path: str) -> None:
    """Move the files of a partitioned table that this run wrote aside into the same partitions of the table at `path`.

    Unlike an append it can run beside other writes to the table.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.globStatus(hadoop_path(f"{source}/*=*/*.parquet")) or []:
        file = status.getPath()
        folder = hadoop_path(hadoop_path(path), file.getParent().getName())
        fs.mkdirs(folder)
        if not fs.rename(file, hadoop_path(folder, file.getName())):
            raise OSError(f"cannot move {file} to {folder}")


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that this run created itself."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        fs.delete(jvm_path, True)


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written once below the checkpoint root and read back, for results that are used several times."""
    path = session.new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
