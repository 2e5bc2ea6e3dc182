"""Jobs over the rows staged for a warehouse bulk load (``property_views``),
checked against their column spec: constraint audits, load-ready export,
slice skew, clustered and partitioned writes, and schema guards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.generators import hash_id
from ..operators import sinks
from ..session import read_table, scratch_path, unique_name
from ..sources.specs import ColumnSpec, load_spec, spec_from_values, spec_schema

STAGED = "property_views"


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGED)


def _spec(spark: SparkSession, tables_dir: str, name: str = STAGED) -> list[ColumnSpec]:
    return load_spec(read_table(spark, tables_dir, "column_specs"), name)


def audit_constraints(df: DataFrame, spec: list[ColumnSpec]) -> DataFrame:
    """Per spec column: nulls, over-long strings, duplicate values of unique or
    key columns, and the resulting violations; one pass over the data."""
    aggs = []
    for c in spec:
        col = F.col(f"`{c.name}`")
        aggs.append(F.count_if(col.isNull()).alias(f"n{c.position}"))
        if c.length and isinstance(c.spark_type, T.StringType):
            aggs.append(F.count_if(F.length(col) > c.length).alias(f"l{c.position}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"l{c.position}"))
        if c.is_unique or c.primary_key:
            aggs.append((F.count(col) - F.count_distinct(col)).alias(f"d{c.position}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"d{c.position}"))
    totals = df.agg(*aggs)
    parts = []
    for c in spec:
        parts += [F.lit(c.name), F.lit(c.position), F.col(f"n{c.position}"), F.col(f"l{c.position}"),
                  F.col(f"d{c.position}"), F.lit(c.required)]
    rows = totals.select(F.inline(F.array(*[
        F.struct(*[p.alias(f"f{i}") for i, p in enumerate(parts[k:k + 6])]) for k in range(0, len(parts), 6)
    ])))
    return rows.select(
        F.col("f0").alias("column_name"),
        F.col("f1").cast("int").alias("position"),
        F.col("f2").cast("long").alias("null_rows"),
        F.col("f3").cast("long").alias("too_long"),
        F.col("f4").cast("long").alias("duplicate_values"),
        (F.when(F.col("f5"), F.col("f2")).otherwise(F.lit(0)) + F.col("f3") + F.col("f4")).cast("long").alias("violations"),
    )


def audit_staged_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the staged rows against their spec."""
    return audit_constraints(_staged(spark, tables_dir), _spec(spark, tables_dir))


def load_ready(df: DataFrame, spec: list[ColumnSpec]) -> tuple[DataFrame, DataFrame]:
    """(rows ready for a bulk load, quarantined rows).

    Rows with a null in a not-null column are quarantined with a reason. The
    others keep their multiplicity, take the spec's column order and types, and
    have strings cut to the declared length in characters.
    """
    required = [c for c in spec if c.required]
    missing = F.lit(None).cast("string")
    for c in reversed(required):
        missing = F.when(F.col(f"`{c.name}`").isNull(), F.lit(f"{c.name} is null")).otherwise(missing)
    flagged = df.withColumn("_reason", missing)
    cols = []
    for c in spec:
        v = F.col(f"`{c.name}`").cast(c.spark_type)
        if c.length and isinstance(c.spark_type, T.StringType):
            v = F.substring(v, 1, int(c.length))
        cols.append(v.alias(c.name))
    good = flagged.where(F.col("_reason").isNull()).select(*cols)
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def load_ready_export(spark: SparkSession, tables_dir: str, target: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Write the staged rows as load-ready Parquet (no partition folders) and read them back."""
    spec = _spec(spark, tables_dir)
    good, bad = load_ready(_staged(spark, tables_dir), spec)
    target = target or scratch_path(spark, "load-ready")
    bad.write.mode("errorifexists").parquet(quarantine or f"{target}-quarantine")
    good.write.mode("errorifexists").parquet(target)
    return sinks.read_with_schema(spark, target, spec_schema(spec))


LOAD_READY_EXPORT_SQL = """
SELECT substr(property_id, 1, 10) AS property_id, substr(property_name, 1, 100) AS property_name,
       substr(sob, 1, 40) AS sob, is_logged_in, substr(mobile_device_locale, 1, 20) AS mobile_device_locale,
       page_views, substr(property_family, 1, 20) AS property_family, utc_date,
       substr(core_action, 1, 20) AS core_action
FROM property_views WHERE sob IS NOT NULL
"""


AUDIT_CONSTRAINTS_SQL = """
WITH s AS (SELECT * FROM column_specs WHERE spec_name = 'property_views')
SELECT name AS column_name, position, null_rows, too_long, duplicate_values,
       (CASE WHEN not_null OR primary_key THEN null_rows ELSE 0 END + too_long + duplicate_values)::BIGINT AS violations
FROM s JOIN (
  SELECT 'property_id' AS c, count(*) FILTER (WHERE property_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE length(property_id) > 10) AS too_long, 0 AS duplicate_values FROM property_views
  UNION ALL SELECT 'property_name', count(*) FILTER (WHERE property_name IS NULL),
         count(*) FILTER (WHERE length(property_name) > 100), 0 FROM property_views
  UNION ALL SELECT 'sob', count(*) FILTER (WHERE sob IS NULL), count(*) FILTER (WHERE length(sob) > 40),
         count(sob) - count(DISTINCT sob) FROM property_views
  UNION ALL SELECT 'is_logged_in', count(*) FILTER (WHERE is_logged_in IS NULL), 0, 0 FROM property_views
  UNION ALL SELECT 'mobile_device_locale', count(*) FILTER (WHERE mobile_device_locale IS NULL),
         count(*) FILTER (WHERE length(mobile_device_locale) > 20), 0 FROM property_views
  UNION ALL SELECT 'page_views', count(*) FILTER (WHERE page_views IS NULL), 0, 0 FROM property_views
  UNION ALL SELECT 'property_family', count(*) FILTER (WHERE property_family IS NULL),
         count(*) FILTER (WHERE length(property_family) > 20), 0 FROM property_views
  UNION ALL SELECT 'utc_date', count(*) FILTER (WHERE utc_date IS NULL), 0, 0 FROM property_views
  UNION ALL SELECT 'core_action', count(*) FILTER (WHERE core_action IS NULL),
         count(*) FILTER (WHERE length(core_action) > 20), 0 FROM property_views
) a ON a.c = s.name
"""


def slice_skew(df: DataFrame, key: str = "sob") -> DataFrame:
    """Rows per slice, share of all rows and ratio to the mean slice size."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    # One row, so that slices stay spread over tasks however many there are.
    totals = per.agg(F.sum("rows").alias("total"), F.count(F.lit(1)).alias("slices"))
    return per.join(F.broadcast(totals)).select(
        key, "rows",
        (F.col("rows") / F.col("total")).cast("double").alias("share"),
        (F.col("rows") / (F.col("total") / F.col("slices"))).cast("double").alias("ratio_to_mean"),
    )


def slice_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly the staged rows spread over slices."""
    return slice_skew(_staged(spark, tables_dir))


SLICE_SKEW_SQL = """
SELECT sob, rows, rows / sum(rows) OVER () AS share, rows / (sum(rows) OVER () / count(*) OVER ()) AS ratio_to_mean
FROM (SELECT sob, count(*)::BIGINT AS rows FROM property_views GROUP BY sob)
"""


def clustered_file_report(spark: SparkSession, path: str, key: str, sort_col: str) -> DataFrame:
    """Per written file: its key value, rows, and whether ``sort_col`` never
    decreases in file order (nulls first)."""
    df = spark.read.parquet(path).select(
        key, sort_col, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_ri")
    )
    w = Window.partitionBy("_file").orderBy("_ri")
    prev = F.lag(sort_col).over(w)
    first = F.row_number().over(w) == 1
    cur = F.col(sort_col)
    ok = first | (prev.isNull()) | (cur.isNotNull() & (cur >= prev))
    checked = df.withColumn("_ok", ok)
    return checked.groupBy("_file").agg(
        F.min(key).alias(key),
        F.count(F.lit(1)).alias("rows"),
        F.bool_and("_ok").alias("sorted"),
    ).select(key, "rows", "sorted")


def write_clustered(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the staged rows so each slice's rows sit together, sorted by date in each file."""
    target = target or scratch_path(spark, "clustered")
    sinks.write_clustered(_staged(spark, tables_dir), target, "sob", "utc_date", folder_col="slice")
    return clustered_file_report(spark, target, "sob", "utc_date")


def write_json_partitioned(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the staged rows as JSON lines in sob=/utc_date= folders and read them back."""
    spec = _spec(spark, tables_dir)
    staged = _staged(spark, tables_dir)
    target = target or scratch_path(spark, "json")
    folders = ["sob", "utc_date"]
    sinks.write_json(sinks.by_folder(staged, folders), target, mode="append", partition_by=folders)
    return sinks.read_with_schema(spark, target, spec_schema(spec), fmt="json")


STAGED_ROWS_SQL = "SELECT * FROM property_views"


def spec_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column specs that the staged rows and the properties satisfy."""
    specs = [spec_from_values(read_table(spark, tables_dir, name), name) for name in (STAGED, "properties")]
    return specs[0].unionByName(specs[1])


def staged_id_repair(spark: SparkSession, tables_dir: str, cut_length: int = 10) -> DataFrame:
    """The staged rows with cut property ids made whole again.

    An id of ``cut_length`` characters that is the start of exactly one property's
    id, and no property's whole id, is replaced by it. The staged rows are saved as
    a catalog table and joined by name with a view of the properties, which has one
    row per start, so no staged row is lost or doubled.
    """
    staged, properties = unique_name("staged_rows"), unique_name("known_properties")
    _staged(spark, tables_dir).write.option("path", scratch_path(spark, "staged-rows")).saveAsTable(staged)
    read_table(spark, tables_dir, "properties").createOrReplaceTempView(properties)
    rest = ", ".join(f"s.`{c}`" for c in spark.table(staged).columns if c != "property_id")
    return spark.sql(f"""
        SELECT coalesce(p.whole_id, s.property_id) AS property_id, {rest}, p.whole_id IS NOT NULL AS repaired
        FROM {staged} s LEFT JOIN (
          SELECT left(property_id, {int(cut_length)}) AS start, min(property_id) AS whole_id FROM {properties}
          GROUP BY left(property_id, {int(cut_length)})
          HAVING count(DISTINCT property_id) = 1 AND min(length(property_id)) > {int(cut_length)}
        ) p ON s.property_id = p.start""")


STAGED_ID_REPAIR_SQL = """
WITH whole AS (
  SELECT s.id, min(p.property_id) AS whole_id
  FROM (SELECT DISTINCT property_id AS id FROM property_views WHERE length(property_id) = 10) s
  JOIN properties p ON starts_with(p.property_id, s.id)
  GROUP BY s.id HAVING count(DISTINCT p.property_id) = 1 AND min(p.property_id) <> s.id
)
SELECT coalesce(whole_id, property_id) AS property_id, property_name, sob, is_logged_in, mobile_device_locale, page_views,
       property_family, utc_date, core_action, whole_id IS NOT NULL AS repaired
FROM property_views LEFT JOIN whole ON property_id = id
"""


def hash_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dictionary word with its hashed id."""
    words = read_table(spark, tables_dir, "vocab_words")
    return words.select("word_no", "word", hash_id(F.col("word")).alias("hashed"))


HASH_ID_SQL = "SELECT word_no, word, substr(sha256(word), 51, 14) AS hashed FROM vocab_words"


def schema_report(target: list[ColumnSpec], incoming: list[ColumnSpec], spark: SparkSession) -> DataFrame:
    """Position-by-position comparison of two specs: names (case-sensitive) and
    declared types must both be equal for a match."""
    rows = []
    t = {c.position: c for c in target}
    i = {c.position: c for c in incoming}
    for pos in sorted(set(t) | set(i)):
        a, b = t.get(pos), i.get(pos)
        match = a is not None and b is not None and a.name == b.name and a.spark_type == b.spark_type
        rows.append((pos, a and a.name, a and a.data_type, b and b.name, b and b.data_type, match))
    schema = ("position int, target_name string, target_type string, incoming_name string, "
              "incoming_type string, match boolean")
    return spark.createDataFrame(rows, schema)


def append_if_same_schema(df: DataFrame, target_path: str, target: list[ColumnSpec],
                          incoming: list[ColumnSpec]) -> tuple[DataFrame, bool]:
    """Append ``df`` only when the two specs match at every position."""
    report = schema_report(target, incoming, df.sparkSession)
    ok = all(r.match for r in report.collect())
    if ok:
        sinks.append_parquet(df, target_path)
    return report, ok


def schema_drift_guard(spark: SparkSession, tables_dir: str, target_spec: str = STAGED,
                       incoming_spec: str = "positional", target: str | None = None) -> DataFrame:
    """Compare the staged rows' spec with an incoming spec; append the staged
    rows, bound to the incoming names, only when they match."""
    specs = read_table(spark, tables_dir, "column_specs")
    t, i = load_spec(specs, target_spec), load_spec(specs, incoming_spec)
    staged = _staged(spark, tables_dir)
    target = target or scratch_path(spark, "guarded")
    report, _ = append_if_same_schema(staged, target, t, i)
    return report


SCHEMA_DRIFT_SQL = """
SELECT coalesce(t.position, i.position) AS position, t.name AS target_name, t.data_type AS target_type,
       i.name AS incoming_name, i.data_type AS incoming_type,
       coalesce(t.name = i.name AND upper(t.data_type) = upper(i.data_type), false) AS match
FROM (SELECT * FROM column_specs WHERE spec_name = 'property_views') t
FULL JOIN (SELECT * FROM column_specs WHERE spec_name = 'positional') i ON t.position = i.position
"""
