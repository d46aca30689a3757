"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("posts", "comments", "posts_stocks_xref", "comments_stocks_xref", "stocks", "cohorts",
          "lexicon", "daily_bars", "raw_posts", "raw_comments", "score_results")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object).map(lambda v: "<NA>" if v is None or v is pd.NA else str(bool(v)))
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.map(_text)
    return out


def _text(v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "<NA>"
    if isinstance(v, pd.Timestamp):
        return v.isoformat(sep=" ") if v != v.normalize() else v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return str(v)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol=1e-7, atol=1e-9,
                     approx_columns=()) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a, b = _normalise(spark_pdf), _normalise(duck_pdf)
    keys = [c for c in a.columns if a[c].dtype == object]
    nums = [c for c in a.columns if c not in keys]
    rounded = [f"_r_{c}" for c in nums]
    for frame in (a, b):
        for c in nums:
            frame[f"_r_{c}"] = frame[c].round(6).fillna(np.inf)
    a = a.sort_values(keys + rounded, kind="mergesort").reset_index(drop=True)
    b = b.sort_values(keys + rounded, kind="mergesort").reset_index(drop=True)
    for c in keys:
        diff = a[c] != b[c]
        assert not diff.any(), f"column {c}: {a.loc[diff, c].head().tolist()} vs {b.loc[diff, c].head().tolist()}"
    for c in nums:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        if c in approx_columns:
            continue
        same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        assert same.all(), f"column {c}: {x[~same][:5]} vs {y[~same][:5]}"
