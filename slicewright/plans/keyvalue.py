"""Key/value jobs: filters, sorted and formatted output, audits, views and joins
over the ``kv_pairs`` catalog data, plus the generated ``records`` view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sinks import write_text
from ..session import read_table, scratch_path, unique_name
from ..sources import catalog

KV_SCHEMA = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("value", T.StringType())])

# Largest generated view that is shipped whole to every task of a join.
RECORDS_BROADCAST_MAX = 10_000_000


def _kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_pairs")


def filter_key_below(spark: SparkSession, tables_dir: str, bound: int = 10) -> DataFrame:
    """Rows with key below ``bound``; null keys drop out."""
    return _kv(spark, tables_dir).where(F.col("key") < bound)


FILTER_KEY_BELOW_SQL = "SELECT key, value FROM kv_pairs WHERE key < 10"


def format_kv_line(key="key", value="value"):
    """``Key: <key>, Value: <value>``, null printed as null."""
    return F.format_string("Key: %d, Value: %s", F.col(key), F.col(value))


def kv_filter_sorted_format(spark: SparkSession, tables_dir: str, bound: int = 10) -> DataFrame:
    """Rows with a small key, ordered by key, each rendered as a text line."""
    return (
        _kv(spark, tables_dir).where(F.col("key") < bound)
        .orderBy("key", F.monotonically_increasing_id())
        .select("key", "value", format_kv_line().alias("line"))
    )


KV_FILTER_SORTED_FORMAT_SQL = """
SELECT key, value, 'Key: ' || key::VARCHAR || ', Value: ' || coalesce(value, 'null') AS line
FROM kv_pairs WHERE key < 10 ORDER BY key
"""


def sort_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows in ascending key order, null keys first.

    A row-unique tie-breaker joins the sort key, so range partitioning can split
    a key that holds many rows over several tasks.
    """
    kv = _kv(spark, tables_dir)
    return (
        kv.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(F.col("key").asc_nulls_first(), F.col("_tie"))
        .drop("_tie")
    )


SORT_GLOBAL_SQL = "SELECT key, value FROM kv_pairs ORDER BY key NULLS FIRST"


def kv_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per kind: null_key, null_value, mismatch (value is not 'val_' + key) or ok."""
    kind = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value") != F.concat(F.lit("val_"), F.col("key").cast("string")), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return _kv(spark, tables_dir).groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


KV_VALUE_AUDIT_SQL = """
SELECT kind, count(*)::BIGINT AS rows FROM (
  SELECT CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
              WHEN value <> 'val_' || key::VARCHAR THEN 'mismatch' ELSE 'ok' END AS kind
  FROM kv_pairs) GROUP BY kind
"""


def rows_per_key_sql(spark: SparkSession, df: DataFrame, view: str | None = None) -> DataFrame:
    """Register ``df`` as a view and count its rows per key with SQL."""
    view = view or unique_name("kv_view")
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT key, count(*) AS n FROM {view} GROUP BY key")


def temp_view_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per key, answered by SQL over a registered view of the key/value data."""
    return rows_per_key_sql(spark, _kv(spark, tables_dir))


TEMP_VIEW_SQL = "SELECT key, count(*)::BIGINT AS n FROM kv_pairs GROUP BY key"


def records_view(spark: SparkSession, n: int = 100, view: str | None = "records") -> DataFrame:
    """Keys 1..n with value 'val_' + key, registered as a view."""
    df = spark.range(1, n + 1).select(F.col("id").alias("key"), F.concat(F.lit("val_"), F.col("id").cast("string")).alias("value"))
    if view:
        df.createOrReplaceTempView(view)
    return df


def join_records(records: DataFrame, kv: DataFrame, records_rows: int) -> DataFrame:
    """Inner equi-join on key, both sides' columns kept under distinct names.

    The generated side has a known row count; it is broadcast under a bound."""
    r = records.select(F.col("key").alias("r_key"), F.col("value").alias("r_value"))
    if records_rows <= RECORDS_BROADCAST_MAX:
        r = F.broadcast(r)
    s = kv.select(F.col("key").alias("s_key"), F.col("value").alias("s_value"))
    return r.join(s, F.col("r_key") == F.col("s_key").cast("long")).select("r_key", "r_value", "s_key", "s_value")


def join_records_kv(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The records view of keys 1..n joined with the key/value data."""
    return join_records(records_view(spark, n, view=None), _kv(spark, tables_dir), n)


JOIN_RECORDS_KV_SQL = """
SELECT r.key AS r_key, r.value AS r_value, s.key AS s_key, s.value AS s_value
FROM (SELECT range AS key, 'val_' || range::VARCHAR AS value FROM range(1, 101)) r
JOIN kv_pairs s ON r.key = s.key
"""


def write_formatted_text(spark: SparkSession, kv: DataFrame, target: str) -> DataFrame:
    """Write each row as one formatted line and read the text back."""
    write_text(kv, format_kv_line(), target, mode="errorifexists")
    return spark.read.option("lineSep", "\n").text(target)


def write_text_format(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Key/value rows written as text, one formatted line per row."""
    return write_formatted_text(spark, _kv(spark, tables_dir), target or scratch_path(spark, "kv-text"))


WRITE_TEXT_FORMAT_SQL = """
SELECT 'Key: ' || coalesce(key::VARCHAR, 'null') || ', Value: ' || coalesce(value, 'null') AS value FROM kv_pairs
"""


def kv_table_load(spark: SparkSession, text_path: str, table: str = "kv", loads: int = 1,
                  location: str | None = None) -> DataFrame:
    """Create table ``key int, value string`` unless it exists, then load the
    Ctrl-A delimited file ``loads`` times (each load appends)."""
    catalog.create_table_if_missing(spark, table, KV_SCHEMA, location)
    for _ in range(loads):
        catalog.load_delimited(spark, table, text_path)
    return spark.table(table)


SCAN_TABLE_SQL = "SELECT key, value FROM kv_pairs"

# One load of the key/value file gives back exactly its rows.
KV_TABLE_LOAD_SQL = "SELECT key, value FROM kv_pairs"


def table_append(spark: SparkSession, tables_dir: str, table: str | None = None, times: int = 1,
                 location: str | None = None) -> DataFrame:
    """Append the staged property rows to a table ``times`` times, creating it first."""
    staged = read_table(spark, tables_dir, "property_views")
    table = table or unique_name("property_views_copy")
    location = location or scratch_path(spark, "table")
    for _ in range(times):
        catalog.append_to_table(staged, table, location)
    return spark.table(table)


TABLE_APPEND_SQL = "SELECT * FROM property_views"
