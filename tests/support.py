"""Row-multiset comparison of Spark results with DuckDB statements over the test tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["reading_messages", "labelled_readings", "baseline_samples", "outlier_samples", "view_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v if math.isinf(v) else float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    return ("s", str(v))


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql):
    a, b = spark_rows(df), duck_rows(con, sql)
    assert len(a) == len(b), f"spark {len(a)} rows, duckdb {len(b)} rows"
    diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
    assert not diff, f"first differences: {diff}"
