"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("order_lines", "line_corrections", "products", "warehouses")


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.dt.strftime("%Y-%m-%d")
        elif s.dtype == object:
            out[c] = s.map(lambda v: v.strftime("%Y-%m-%d") if isinstance(v, (dt.date, dt.datetime))
                           else v)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(bool)
    return out


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Both results have the same columns and rows (doubles to ``rel``)."""
    left = _normal(spark_df.toPandas())
    right = _normal(duck_frame(sql, data_dir))
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    keys = list(left.columns)
    left = left.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    right = right.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        a, b = left[c], right[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            both_nan = np.isnan(x) & np.isnan(y)
            same_inf = np.isinf(x) & np.isinf(y) & (np.sign(x) == np.sign(y))
            close = np.isclose(x, y, rtol=rel, atol=1e-9)
            ok = both_nan | same_inf | close
            assert ok.all(), (c, left[~ok].head(), right[~ok].head())
        else:
            xa = a.astype(object).where(a.notna(), None).tolist()
            ya = b.astype(object).where(b.notna(), None).tolist()
            xa = [int(v) if isinstance(v, (np.integer,)) else v for v in xa]
            ya = [int(v) if isinstance(v, (np.integer,)) else v for v in ya]
            assert xa == ya, (c, [(p, q) for p, q in zip(xa, ya) if p != q][:5])
    return len(left)
