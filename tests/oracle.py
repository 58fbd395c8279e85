"""Helpers that run reference SQL in DuckDB over the raw tables and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("pings", "pings_fw2", "ping_files")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    a = sorted(rows_of(spark_rows), key=_key)
    b = sorted(rows_of(duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, f"row {i} col {j}: {x} vs {y}"
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x} vs {y}"
            else:
                assert u == v, f"row {i} col {j}: {x} vs {y}"


def compare(df, sql: str, path: str, **tol) -> int:
    """Run both sides and compare as multisets; returns the row count."""
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = duck(path).execute(sql).fetchall()
    assert_same_rows(spark_rows, duck_rows, **tol)
    return len(spark_rows)
