"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

RAW_TABLES = ["raw_customers", "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql: str, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return [names[i] for i in idx], [tuple(_norm(r[i]) for i in idx) for r in data]


def _key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> int:
    names, expected = rows_of_duck(con, sql, columns)
    cols = columns or names
    assert [c for c in df.columns if c in cols] == list(cols) or columns, (df.columns, names)
    got = rows_of_spark(df, cols)
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        missing = [r for r in exp_sorted if r not in set(got_sorted)][:5]
        extra = [r for r in got_sorted if r not in set(exp_sorted)][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(expected)}\n"
            f"only in duckdb: {missing}\nonly in spark: {extra}"
        )
    return len(got)
