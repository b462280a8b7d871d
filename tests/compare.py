"""Bag comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("catalog_options", "link_rows", "landed_pages", "fetch_log", "record_results", "resume_marker")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_bag(df, folder: str, sql: str, float_cols=()) -> int:
    cols, expected = duckdb_rows(folder, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = spark_rows(df, cols)
    want = [tuple(_norm(v) for v in row) for row in expected]
    if float_cols:
        idx = [cols.index(c) for c in float_cols]
        got = [tuple(round(v, 2) if i in idx and isinstance(v, float) else v for i, v in enumerate(r)) for r in got]
        want = [tuple(round(v, 2) if i in idx and isinstance(v, float) else v for i, v in enumerate(r)) for r in want]
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra}"
    return len(got)
