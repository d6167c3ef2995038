"""The whole daily job: from landed log lines to the published event fact."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.model import FACT_EVENT_COLUMNS, FACT_EVENT_KEY, FACT_EVENT_SCHEMA
from starforge.operators.checks import CheckFailed, require_not_null, require_unique
from starforge.operators.staging import receive_days
from starforge.plans import event_star, publish
from starforge.plans.warehouse import Warehouse
from starforge.sources.tables import written

log_messages = logging.getLogger(__name__)

_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_fact_csv(fact: DataFrame, path: str) -> None:
    """Write fact batches as CSV with a header, one folder per receive day; other days' files stay."""
    writer = fact.hint("rebalance", "receive_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("receive_date").option("header", True).option("timestampFormat", _INSTANT).csv(path)


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Fact batches from CSV files with a header, with typed columns and their receive_date."""
    schema = T.StructType([*FACT_EVENT_SCHEMA.fields, T.StructField("receive_date", T.StringType())])
    return spark.read.schema(schema).option("header", True).option("timestampFormat", _INSTANT).csv(path)


def publish_receive_days(spark: SparkSession, log: DataFrame, wh: Warehouse, fact_path: str) -> bool:
    """Load the receive days of `log` into the star `wh` and upsert their facts into the published fact.

    Any number of days gives what one run per day, in order, would: where several
    batches hold the same key, the ids of the last one count. Returns False, with the
    published fact unchanged, if the batch fails its checks.
    """
    days = receive_days(log)
    files = wh.path("fact_event_csv")
    write_fact_csv(event_star.load_receive_days(spark, log, wh).where(F.col("receive_date").isin(days)), files)
    # The text is parsed once, for the checks and for the upsert.
    batches = written(read_fact_csv(spark, files).where(F.col("receive_date").isin(days)), "fact-batches")
    try:  # each day's batch by itself, before later days replace its rows
        require_not_null(batches, FACT_EVENT_COLUMNS)
        require_unique(batches, [*FACT_EVENT_KEY, "receive_date"])
    except CheckFailed as exc:
        log_messages.warning("receive days not published: %s", exc)
        return False
    ids = [c for c in FACT_EVENT_COLUMNS if c not in FACT_EVENT_KEY]
    # Numbers are compared in a hash table; a text or struct would have every batch sorted.
    day = F.unix_date(F.to_date("receive_date"))
    batch = batches.groupBy(*FACT_EVENT_KEY).agg(*[F.max_by(c, day).alias(c) for c in ids])
    return publish.publish_fact_batch(spark, batch, fact_path, wh.fact_staging, wh.scratch("merged_days"))
