"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        values = df[c].dropna()
        if df[c].dtype == object and len(values) and isinstance(values.iloc[0], dt.date):
            df[c] = pd.to_datetime(df[c])
        kind = str(df[c].dtype)
        if kind.startswith("datetime"):
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_convert(None).astype("datetime64[us]")
        elif kind.startswith("float"):
            # Nullable integers arrive as floats from some readers.
            if values.map(lambda v: float(v).is_integer()).all():
                df[c] = df[c].astype("Int64")
            else:
                df[c] = df[c].round(6)
        elif kind.lower().startswith(("int", "uint")):
            df[c] = df[c].astype("Int64")
        elif kind in ("bool", "boolean"):
            df[c] = df[c].astype("boolean")
        else:
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df


def same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> tuple[bool, str]:
    """Whether both frames hold the same multiset of rows over the expected columns."""
    cols = list(expected.columns)
    if sorted(cols) != sorted(got.columns):
        return False, f"columns differ: {sorted(got.columns)} vs {sorted(cols)}"
    g, e = _normalise(got[cols]), _normalise(expected[cols])
    key = lambda df: df.astype(str).value_counts().sort_index()
    gk, ek = key(g), key(e)
    if len(g) != len(e) or not gk.equals(ek):
        diff = gk.subtract(ek, fill_value=0)
        return False, f"{len(g)} rows vs {len(e)} expected; differing rows:\n{diff[diff != 0].head(10)}"
    return True, ""
