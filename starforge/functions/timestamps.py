"""Column expressions for event times, date and time keys and event ids.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation. Date and time keys are rendered in the session time zone,
which `starforge.session.prepare` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an event time: date, 'T' or space, time, an optional
# fraction of one to six digits, then 'Z' or a +HH:MM / -HH:MM offset.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


# Receive day embedded in a log file name such as event_log_20240401_s000.csv.
LOG_FILE_DAY = r"_(\d{8})(?:_|\.|$)"


def parse_event_time(raw: Column) -> Column:
    """The instant a raw event time names, or NULL when it is not valid.

    The shape is checked first; the cast then rejects impossible dates and
    times such as 2024-04-31 or 24:00:00 and applies the offset.
    """
    return F.when(raw.rlike(TIMESTAMP_SHAPE), raw.try_cast("timestamp"))


def date_key(ts: Column) -> Column:
    """The UTC date of an instant as YYYY-MM-DD text."""
    return F.date_format(ts, "yyyy-MM-dd")


def time_key(ts: Column) -> Column:
    """The UTC time of day as HH:MM:SS, plus six fraction digits when not zero."""
    has_fraction = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0
    return F.when(has_fraction, F.date_format(ts, "HH:mm:ss.SSSSSS")).otherwise(
        F.date_format(ts, "HH:mm:ss")
    )


def compact_date(ts: Column) -> Column:
    """The UTC date of an instant as YYYYMMDD."""
    return F.date_format(ts, "yyyyMMdd")


def padded_counter(n: Column) -> Column:
    """A counter as text of at least four digits; longer numbers are never cut."""
    return F.format_string("%04d", n)


def fact_event_id(ts: Column, position: Column) -> Column:
    """Event id such as 20240101_0007: the event's UTC date and its batch position."""
    return F.concat(compact_date(ts), F.lit("_"), padded_counter(position))


def receive_day(log_file: Column) -> Column:
    """The YYYYMMDD receive day named in a log file, as YYYY-MM-DD."""
    digits = F.regexp_extract(log_file, LOG_FILE_DAY, 1)
    return F.when(
        digits != "",
        F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)),
    )
