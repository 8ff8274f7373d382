"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, (list, tuple, np.ndarray)):
        return (2, str([_key(x) for x in v]))
    return (1, v) if not isinstance(v, str) else (3, v)


def _close(a, b, rtol, atol) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (list, tuple, np.ndarray)):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows(df: pd.DataFrame, key=None) -> list[tuple]:
    df = _normalise(df)
    values = [tuple(None if (v is pd.NaT) else v for v in r) for r in df.itertuples(index=False, name=None)]
    cols = list(df.columns)
    order = [cols.index(k) for k in key] if key else list(range(len(cols)))
    return sorted(values, key=lambda r: [_key(r[i]) for i in order] + [_key(x) for x in r])


def assert_same(spark_df, sql: str, tables: str, key=None, rtol=1e-7, atol=1e-9) -> int:
    """Assert equal columns and rows (floats within tolerance); return the row count."""
    got = spark_df.toPandas()
    want = duck(tables).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, key), rows(want, key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} expected"
    for i, (a, b) in enumerate(zip(g, w)):
        ok = all(_close(x, y, rtol, atol) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark  {a}\n oracle {b}"
    return len(g)
