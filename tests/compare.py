"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from reelmart.sources.raw import API_RESPONSES, RAW_TABLES


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in [*RAW_TABLES, API_RESPONSES]:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(sql: str, sf_dir: str) -> Counter:
    con = duck_connection(sf_dir)
    try:
        return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return f"missing {sum((expected - got).values())}: {missing}\nextra {sum((got - expected).values())}: {extra}"


def assert_same(df, sql: str, sf_dir: str) -> None:
    expected = duck_rows(sql, sf_dir)
    got = spark_rows(df)
    assert expected == got, diff(expected, got)
