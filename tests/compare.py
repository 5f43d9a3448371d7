"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("rating_lines", "item_feature_lines", "user_feature_lines", "score_requests", "feed_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, np.integer, np.floating)):
        v = float(v)
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of ``df`` as comparable tuples: doubles rounded to 6 places, NaN as null."""
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, tol: float = 1e-6) -> int:
    """Assert the Spark frame and the SQL result hold the same multiset of rows."""
    left = spark_df.toPandas()
    cols = columns or list(left.columns)
    right = con.execute(sql).df()
    a, b = rows(left, cols), rows(right, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            elif isinstance(u, tuple) and isinstance(v, tuple):
                assert len(u) == len(v) and all(
                    (p == q) if not (isinstance(p, float) and isinstance(q, float)) else abs(p - q) <= tol * max(1.0, abs(q))
                    for p, q in zip(u, v)
                ), (x, y)
            else:
                assert u == v, (x, y)
    return len(a)
