"""The ids that a table holds, kept beside it as bitmaps.

A load that skips rows already stored needs to know only which ids the table has. The set holds
one bit per id, 32,768 ids to a row, and the names of the table's files it was made from. Each
use first adds the files written since, so a daily load reads the ids of the previous load and
not the whole table. A part of the set whose files were replaced no longer counts, and its
remaining files are read again. So the set is right whatever happened to the table, also after
a load that stopped half-way.

Ids should be roughly consecutive, as order numbers are: an id far from all others takes a row
of 4 KB before compression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_table_or_empty, table_exists

# `part` names the write that a row came with. Rows with a file name list the files it covers.
SCHEMA = "bucket long, ids binary, file string, part string"


def _data_files(spark: SparkSession, path: str) -> set[str]:
    if not table_exists(spark, path):
        return set()
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return {n for n in names if not n.startswith(("_", "."))}


def _add_part(spark: SparkSession, table: str, id_col: str, files: set[str], every: bool, path: str) -> None:
    """Write the ids of some files of the table as a new part of the set, visible all at once."""
    paths = [table] if every else [f"{table}/{name}" for name in sorted(files)]
    ids = spark.read.schema(f"{id_col} long").parquet(*paths)
    bits = ids.groupBy(F.bitmap_bucket_number(id_col).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("ids")
    )
    names = spark.createDataFrame([(name,) for name in sorted(files)], "file string")
    part = f"p{uuid.uuid4().hex}"
    hidden, shown = (spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}{part}") for prefix in ("_", "part="))
    bits.unionByName(names, allowMissingColumns=True).write.parquet(hidden.toString())
    if not hidden.getFileSystem(spark._jsc.hadoopConfiguration()).rename(hidden, shown):
        raise OSError(f"could not add to the ids of {table}")


def stored_ids(spark: SparkSession, table: str, id_col: str, path: str) -> DataFrame:
    """The set of ids of an unpartitioned table, brought up to date; `path` is where the set is kept.

    A bucket may have several rows, whose ids add up. The row with a NULL bucket stands for a NULL id.
    """
    present = _data_files(spark, table)
    covered: dict[str, set[str]] = {}
    known = read_table_or_empty(spark, path, spark.createDataFrame([], SCHEMA).schema)
    for part, file in known.where("file is not null").select("part", "file").collect():  # one row per file of the table
        covered.setdefault(part, set()).add(file)
    current = {part: files for part, files in covered.items() if files <= present}
    missing = present.difference(*current.values())
    if missing:
        _add_part(spark, table, id_col, missing, missing == present, path)
    if not present:
        return spark.createDataFrame([], SCHEMA).select("bucket", "ids")
    stale = sorted(covered.keys() - current.keys())
    return spark.read.schema(SCHEMA).parquet(path).where(F.col("file").isNull() & ~F.col("part").isin(stale)).select("bucket", "ids")


def _holds(ids: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(ids, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def without_ids(rows: DataFrame, id_col: str, stored: DataFrame) -> DataFrame:
    """The rows whose id is not in a set; NULL is an id like any other."""
    number = rows[id_col]
    same_bucket = F.bitmap_bucket_number(number).eqNullSafe(stored["bucket"])
    return rows.join(stored, same_bucket & (number.isNull() | _holds(stored["ids"], F.bitmap_bit_position(number))), "left_anti")
