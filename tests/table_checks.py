"""Where the test tables lie, DuckDB views over them, and comparison of results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("dim_clients", "dim_content", "fact_content_daily", "fact_content_query", "content_snapshot",
          "linked_snapshot", "content_id_map")


def data_root(scale: str) -> str:
    """A folder of tables next to sf0.001 / sf0.01 / sf0.1 (``odd`` holds the deliberately dirty copy)."""
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, scale)
    if not os.path.isdir(path) and scale == "odd":
        path = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    return path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    """A plain, comparable Python value: nulls to None, timestamps to dates, arrays to tuples."""
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(normalize(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                        abs_tol: float = 1e-9) -> None:
    """Same columns in the same order and the same multiset of rows; floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(normalize(v) for v in r) for r in actual.itertuples(index=False)), key=_sort_key)
    e = sorted((tuple(normalize(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        for c, u, v in zip(actual.columns, x, y):
            assert _same(u, v, rel, abs_tol), (c, i, u, v, x, y)
