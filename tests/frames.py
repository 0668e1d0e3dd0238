"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math

import pandas as pd


def _instant(v) -> str:
    return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")


def _number(v):
    if v is None or pd.isna(v):
        return None
    f = float(v)
    return str(int(f)) if f.is_integer() and abs(f) < 2**53 else f"{f:.6g}"


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.map(lambda v: None if pd.isna(v) else _instant(v))
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else
                           (_instant(v) if hasattr(v, "isoformat") else v))
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object).map(_number)
    return out


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, float_cols_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    assert len(got) == len(duck_pdf), f"rows: spark {len(got)} vs oracle {len(duck_pdf)}"
    a = _normalize(got)
    b = _normalize(duck_pdf)
    key = lambda df: df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)
    left, right = key(a), key(b)
    diff = (left != right).any(axis=1)
    assert not diff.any(), f"first differing rows:\n{left[diff].head()}\n{right[diff].head()}"
