"""Helpers comparing Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from linewise.sources.lines import LINE_TABLES, table_path


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def norm(value):
    """Comparable form: floats rounded, sequences as tuples, structs as tuples."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).items())[:5]
    extra = list((a - e).items())[:5]
    assert a == e, f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)} rows)"
