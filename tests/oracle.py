"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck(book_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(book_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if isinstance(value, float):
        return round(value, places) + 0.0
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(df: DataFrame, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def sql_rows(book_dir: str, sql: str, places: int = 6) -> Counter:
    con = duck(book_dir)
    try:
        return Counter(tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_matches(df: DataFrame, book_dir: str, sql: str, places: int = 6) -> None:
    got, want = rows_of(df, places), sql_rows(book_dir, sql, places)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
