"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR/<scale>``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str):
    """An in-process DuckDB connection with one view per Parquet table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        return (3, 0) if math.isnan(v) else (1, round(v, 4))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (4, str(v))


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, context: str = "") -> None:
    """Compare two row collections as multisets, floats within tolerance."""
    g = sorted((norm(r) for r in got), key=_key)
    w = sorted((norm(r) for r in want), key=_key)
    assert len(g) == len(w), f"{context}: {len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert close(a, b), f"{context}: row {i} differs:\n got  {a}\n want {b}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
