"""Text normalisation for reports over free-text log fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfc_strip(values: pd.Series) -> pd.Series:
    # Spark has no built-in Unicode normalisation; this vectorised helper only
    # composes characters (decomposed Hangul becomes composed Hangul) and
    # strips Unicode white space at both ends.
    return values.map(lambda v: unicodedata.normalize("NFC", v).strip() if isinstance(v, str) else v)


def nfc_trimmed(text: Column) -> Column:
    """Text in Unicode NFC without surrounding white space; empty becomes NULL."""
    cleaned = _nfc_strip(text)
    return F.when(cleaned != "", cleaned)


def canonical(text: Column) -> Column:
    """Surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
