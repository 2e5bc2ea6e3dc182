"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def sql_rows(tables_dir: str, sql: str):
    return Counter(norm(tuple(r)) for r in duck(tables_dir).execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str):
    got, want = spark_rows(df), sql_rows(tables_dir, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")


def sql_list(tables_dir: str, sql: str):
    """Result rows of a DuckDB statement, as a list of tuples."""
    return [tuple(r) for r in duck(tables_dir).execute(sql).fetchall()]
