"""Data model: table schemas and dimension specifications of both stars."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its table name, natural key columns and surrogate id column.

    Dimensions are insert-only: an unseen natural key gets the next integer id,
    a stored row never changes, and NULL is a key like any other.
    """

    name: str
    keys: tuple[str, ...]
    id_col: str

    @property
    def columns(self) -> list[str]:
        return [self.id_col, *self.keys]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.id_col, T.LongType(), False)]
        fields += [T.StructField(k, T.StringType(), True) for k in self.keys]
        return T.StructType(fields)


# Event star dimensions, keyed on columns of the staged event log.
DIM_MEMBER = DimensionSpec("dim_member", ("dl_member_id",), "member_id")
DIM_EVENT_TYPE = DimensionSpec("dim_event_type", ("event",), "event_type_id")
DIM_STUDY = DimensionSpec("dim_study", ("dl_study_id",), "study_id")
DIM_DATE = DimensionSpec("dim_date", ("date",), "date_id")
DIM_TIME = DimensionSpec("dim_time", ("time",), "time_id")

# Lookup order of the event fact and the registry of the dimension folder.
EVENT_DIMENSIONS = (DIM_EVENT_TYPE, DIM_MEMBER, DIM_STUDY, DIM_DATE, DIM_TIME)
DIMENSION_REGISTRY = {spec.name: spec for spec in (DIM_MEMBER, DIM_EVENT_TYPE, DIM_STUDY, DIM_DATE, DIM_TIME)}

# Order star dimensions, keyed on pairs of order log columns.
DIM_CUSTOMER = DimensionSpec("dim_customer", ("customer_name", "region"), "customer_id")
DIM_PRODUCT = DimensionSpec("dim_product", ("product_name", "category"), "product_id")
ORDER_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)

# The nine fields of a raw event log line, in header (sorted) order.
RAW_EVENT_FIELDS = (
    "dl_attendee_id",
    "dl_cancel_reason",
    "dl_login_method",
    "dl_matched_with",
    "dl_matching_type",
    "dl_member_id",
    "dl_study_id",
    "event",
    "timestamp",
)

# A landed event log line: where it came from, the raw text fields, landing time.
EVENT_LOG_SCHEMA = T.StructType(
    [T.StructField("log_file", T.StringType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_EVENT_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

# The seven event types the service emits, exactly as written.
KNOWN_EVENT_TYPES = (
    "member_login",
    "member_logout",
    "member_join",
    "member_delete",
    "study_matching",
    "study_cancel",
    "study_complete",
)

FACT_EVENT_COLUMNS = (
    "member_id",
    "event_type_id",
    "date_id",
    "time_id",
    "study_id",
    "event_timestamp",
    "fact_event_id",
)

FACT_EVENT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), False) for c in FACT_EVENT_COLUMNS[:5]]
    + [
        T.StructField("event_timestamp", T.TimestampType(), False),
        T.StructField("fact_event_id", T.StringType(), False),
    ]
)

# The upsert key of the published event fact.
FACT_EVENT_KEY = ("event_timestamp", "fact_event_id")

# Storage column the published event fact is partitioned by: the UTC day.
EVENT_DATE_COL = "event_date"

ORDER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
    ]
)

FACT_ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "amount")

FACT_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("amount", T.DoubleType(), True),
    ]
)

# Columns a published order star table must carry (extra columns are allowed).
ORDER_STAR_COLUMNS = {
    "dim_customer": ("customer_name", "region", "customer_id"),
    "dim_product": ("product_name", "category", "product_id"),
    "fact_order": FACT_ORDER_COLUMNS,
}
