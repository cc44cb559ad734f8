"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

from shopspark.schemas import ALL_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def canon(value):
    """A hashable, order-free form of a value, equal across Spark and DuckDB."""
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, decimal.Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, int):
        return ("n", str(decimal.Decimal(value)))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, Row):
        return ("s", tuple(canon(v) for v in value))
    if isinstance(value, dict):
        return ("s", tuple(canon(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("a", tuple(canon(v) for v in value))
    return ("x", str(value))


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    got = spark_rows(df)
    want = sql_rows(con, sql)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows from Spark, {sum(want.values())} from SQL\n"
            f"missing (first 5): {missing}\nextra (first 5): {extra}"
        )
    return sum(got.values())
