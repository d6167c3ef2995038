"""Locations of the warehouse tables below one root folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge.model import DimensionSpec
from starforge.sources.tables import read_table_or_empty


@dataclass(frozen=True)
class Warehouse:
    """A warehouse: one Parquet table folder per table below `root`.

    Event loads of different receive days may run at the same time, because they grow the
    dimensions in turn. All other jobs assume a single writer per table.
    """

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def staged_events(self) -> str:
        return self.path("staged_event_log")

    @property
    def quarantine(self) -> str:
        return self.path("quarantined_event_lines")

    @property
    def fact_event(self) -> str:
        return self.path("fact_event")

    @property
    def fact_staging(self) -> str:
        return self.path("fact_event_staging")

    @property
    def fact_order(self) -> str:
        return self.path("fact_order")

    @property
    def fact_order_ids(self) -> str:
        return self.path("fact_order_ids")

    @property
    def dimension_lock(self) -> str:
        return self.path("_locks/dimensions")

    def scratch(self, label: str) -> str:
        """A new, unique work folder name for one step of one run."""
        return self.path(f"_work/{label}-{uuid.uuid4().hex[:12]}")

    def dimension(self, spark: SparkSession, spec: DimensionSpec) -> DataFrame:
        """The stored dimension, or an empty one when it has not been created yet."""
        return read_table_or_empty(spark, self.path(spec.name), spec.schema).select(*spec.columns)
