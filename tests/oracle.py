"""Comparison of Spark query results with SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["status_reports", "hourly_parts", "weather_payloads", "readings_payloads", "calendar_files",
          "feed_snapshots", "info_archive"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return int(v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) else (2, str(v)) for v in row)


def same(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_same_rows(spark_df, sql_pdf: pd.DataFrame, keys=None, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns in the same order, same number of rows, and equal rows after sorting by key."""
    cols = list(spark_df.columns)
    assert list(sql_pdf.columns) == cols, f"columns differ: {cols} vs {list(sql_pdf.columns)}"
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(sql_pdf, cols)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    got.sort(key=lambda r: _key([r[i] for i in idx]))
    want.sort(key=lambda r: _key([r[i] for i in idx]))
    for g, w in zip(got, want):
        for c, x, y in zip(cols, g, w):
            assert same(x, y, rel, abs_), f"{c}: {x!r} != {y!r} in {g} vs {w}"
