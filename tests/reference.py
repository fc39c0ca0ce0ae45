"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    # Floats sort by a coarse rounding, so summation-order noise cannot reorder rows.
    return tuple(
        (x is None, f"{x:.3f}" if isinstance(x, float) and not math.isnan(x) else str(x))
        for x in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert _same(g, e), (g, e)


def assert_matches_sql(df, con, sql: str) -> None:
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in result.fetchall()), key=_key)
    assert df.columns == expected_cols
    assert_same_rows(rows_of(df), expected)
