"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _micros(v):
    """Dates and timestamps as microseconds since the epoch (naive = UTC)."""
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        return int(ts.value // 1000)
    if isinstance(v, datetime.date):
        return int(pd.Timestamp(v).value // 1000)
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(_micros)
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.copy()
    for c in df.columns:
        keyed[c] = df[c].map(lambda v: (1, "") if v is None or (isinstance(v, float) and math.isnan(v))
                             else (0, round(v, 6) if isinstance(v, float) else v))
    order = sorted(range(len(df)), key=lambda i: tuple(keyed.iloc[i]))
    return df.iloc[order].reset_index(drop=True)


def _close(a, b, rel: float, abs_: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (np.integer, int)) and isinstance(b, (np.integer, int)):
        return int(a) == int(b)
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the DuckDB result hold the same rows
    (as a multiset, columns by name).  Returns the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got, want = _sort(_normalise(got)), _sort(_normalise(want))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = got.astype(object).where(got.notna(), None)
    want = want.astype(object).where(want.notna(), None)
    for i in range(len(got)):
        for c in got.columns:
            a, b = got.at[i, c], want.at[i, c]
            assert _close(a, b, rel, abs_), f"row {i} column {c}: {a!r} != {b!r}\n{got.iloc[i].to_dict()}\n{want.iloc[i].to_dict()}"
    return len(got)
