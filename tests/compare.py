"""Compare a Spark result with a DuckDB result of the same query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v



def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is not None else "", str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _round_for_sort(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(round(x, 6))
        elif isinstance(x, tuple):
            out.append(tuple(round(y, 6) if isinstance(y, float) else y for y in x))
        else:
            out.append(x)
    return tuple(out)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str):
    """Column names and rows of a DuckDB query."""
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_frames_match(spark_df, expected, tol: float = 1e-6, ordered: bool = False):
    """``expected`` is ``(columns, rows)`` as returned by ``sql_rows``."""
    cols, rows = expected
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    b = [tuple(_norm(x) for x in r) for r in rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: _key(_round_for_sort(r)))
        b = sorted(b, key=lambda r: _key(_round_for_sort(r)))
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, tol), f"row {i}: spark {x} != sql {y}"
