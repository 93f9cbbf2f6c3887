"""Shared fixtures: one local session, DuckDB views over the test tables and a
result comparison that tolerates floating-point noise."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from marquee.session import build_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


def sf_dir(sf: str = "0.01") -> str:
    return str(DATA_DIR / f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", 8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-ckpt-"))
    yield s


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_frames_match(spark_df, sql: str, folder: str):
    con = duck_for(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_sort_key)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _close(g, e), (g, e)
