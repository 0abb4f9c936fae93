"""Compare a DataFrame with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_pages", "scraped_rows", "insider_trades", "load_marker")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def normal(value):
    """A comparable form of one value: UTC-naive times, rounded floats, tuples for lists."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "__int__") and type(value).__name__ == "Decimal":
        return int(value)
    return value


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert equal multisets of rows (same column names); return the row count."""
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    keep = [c for c in d_cols if c not in ignore]
    s_index = [s_cols.index(c) for c in keep]
    d_index = [d_cols.index(c) for c in keep]
    left = Counter(tuple(normal(r[i]) for i in s_index) for r in s_rows)
    right = Counter(tuple(normal(r[i]) for i in d_index) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_sql = list((right - left).elements())[:5]
    assert left == right, f"columns {keep}\nonly in Spark: {only_spark}\nonly in SQL: {only_sql}"
    return sum(left.values())
