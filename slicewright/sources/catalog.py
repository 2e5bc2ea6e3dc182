"""Catalog tables: create, load delimited files, append DataFrames, scan.

Tables are Parquet tables in the session catalog, created with an explicit
location when one is given, so they work with or without Hive support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .delimited import read_hive_text


def create_table_if_missing(spark: SparkSession, table: str, schema: T.StructType, location: str | None = None) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{loc}")


def load_delimited(spark: SparkSession, table: str, path: str, sep: str = "\x01", null_token: str = "\\N") -> None:
    """Append a Hive-style delimited text file to a table; loading twice doubles the rows."""
    schema = spark.table(table).schema
    read_hive_text(spark, path, schema, sep, null_token).write.insertInto(table)


def append_to_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append a DataFrame to a table, creating it on first use."""
    w = df.write.mode("append").format("parquet")
    if location and not df.sparkSession.catalog.tableExists(table):
        w = w.option("path", location)
    w.saveAsTable(table)


def save_distributed(df: DataFrame, table: str, key: str, sort_col: str, location: str | None = None,
                     buckets: int | None = None) -> DataFrame:
    """Save a new table by distribution key and sort key: one file per bucket of
    ``key``, its rows sorted by ``sort_col``. Tables with the same key and number of
    buckets (by default the session's shuffle partitions) join without a shuffle."""
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(sort_col)
    if location:
        w = w.option("path", location)
    w.saveAsTable(table)
    return df.sparkSession.table(table)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Every row of a catalog table."""
    return spark.table(table)
