"""Delimited-text readers: inferred CSV, typed CSV with visible bad lines,
ragged CSV, and Hive-style Ctrl-A files.

All are Spark's CSV or text reader plus column expressions, so files are split
and parsed on executors.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "corrupt_record"


_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _fields(value, schema: T.StructType, **options):
    """A line's fields as a struct. Spaces before a quoted first field go inside its quotes,
    where the parser keeps them and still knows the field as quoted."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(F.regexp_replace(value, r'^( +)"', '"$1'), ddl, {**_OPTIONS, **options})


def _data_lines(spark: SparkSession, path: str, header: bool) -> tuple[list[str], DataFrame]:
    """The header's column names, and the lines (``value``) that are neither blank nor a header."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.trim("value") != "")
    if not header:
        return [], lines
    names = spark.read.options(**_OPTIONS).option("header", "true").option("recursiveFileLookup", "true").csv(path).columns
    if not names:
        return [], lines
    first = _fields(F.col("value"), T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))]))
    is_header = F.lit(True)
    for i, name in enumerate(names):
        is_header = is_header & first[f"c{i}"].eqNullSafe(F.lit(name))
    return names, lines.where(~is_header)


_TIME = r"[ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?"
# The types a column may get, narrowest first, and how their values are written.
INFERRED_TYPES = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Inf(inity)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": rf"\d{{4}}-\d\d-\d\d({_TIME})?",
    "boolean": r"(?i)true|false",
}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line per file and types inferred over all files.

    Quoted fields lose their quotes, doubled quotes become one, empty fields are
    null and leading spaces stay part of the value, also before a quote. A column
    gets the first of ``INFERRED_TYPES`` that all its values fit, and stays text
    if there is none or if it has no values. One pass over the lines checks all
    columns and types; nothing is written.
    """
    names, lines = _data_lines(spark, path, header=True)
    if not names:
        return spark.createDataFrame([], T.StructType([]))
    texts = [f"c{i}" for i in range(len(names))]
    fields = lines.select(_fields(F.col("value"), T.StructType([T.StructField(c, T.StringType()) for c in texts])).alias("row"))
    fields = fields.select(*(F.when(F.col("row")[c] != "", F.col("row")[c]).alias(c) for c in texts))

    def fits(column: str, type_name: str):
        value = F.col(column)
        return F.every(F.when(value.isNotNull(), value.rlike(f"^({INFERRED_TYPES[type_name]})$") & value.try_cast(type_name).isNotNull()))

    found = fields.agg(*(fits(c, t).alias(f"{c} {t}") for c in texts for t in INFERRED_TYPES)).first()
    types = [next((t for t in INFERRED_TYPES if found[f"{c} {t}"]), "string") for c in texts]
    return fields.select(*(F.col(c).cast(t).alias(name) for c, t, name in zip(texts, types, names)))


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                     date_format: str | None = None) -> DataFrame:
    """CSV under a declared schema. A line whose field count or values do not
    fit keeps its raw text in ``corrupt_record`` and has every other field null,
    whichever columns are selected afterwards."""
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    if date_format:
        options["dateFormat"] = date_format
    lines = _data_lines(spark, path, header)[1]
    parsed = lines.select("value", _fields(F.col("value"), full, **options).alias("row"))
    bad = F.col(f"row.{CORRUPT}").isNotNull()
    return parsed.select(
        *[F.when(~bad, F.col("row")[f.name]).alias(f.name) for f in schema.fields],
        F.when(bad, F.col("value")).alias(CORRUPT),
    )


def pivot_two_digit_years(c, pivot: int = 50):
    """Dates parsed from ``yy`` land in 2000..2099; move years from 2000+pivot
    back a century, so 00..49 mean 2000..2049 and 50..99 mean 1950..1999."""
    return F.when(F.year(c) >= 2000 + pivot, F.add_months(c, -1200)).otherwise(c)


# Declared layout of the staff files: header names with spaces replaced by underscores.
STAFF_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Hire_Date", T.DateType()),
    T.StructField("Salary", T.DecimalType(10, 2)),
    T.StructField("Sick_Days_remaining", T.IntegerType()),
])


def read_staff(spark: SparkSession, path: str) -> DataFrame:
    """Staff files: two-digit-year hire dates, decimal salaries, bad lines visible."""
    df = read_csv_checked(spark, path, STAFF_SCHEMA, header=True, date_format="MM/dd/yy")
    return df.withColumn("Hire_Date", pivot_two_digit_years(F.col("Hire_Date")))


# Declared layout of the address files.
ADDRESS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("date_joined", T.StringType()),
])


def read_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Address files whose rows may hold more fields than the header: such rows
    keep their raw line and get null fields instead of losing data silently."""
    return read_csv_checked(spark, path, ADDRESS_SCHEMA, header=True)


def read_hive_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\x01",
                   null_token: str = "\\N") -> DataFrame:
    """Hive's default text layout: fields split on Ctrl-A, ``\\N`` for null,
    everything else (empty strings, trailing spaces) kept as written. As with
    Hive's schema on read, a value that does not parse as its column's type
    reads as null instead of failing the load."""
    fields = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields, start=1):
        raw = F.when(F.size(fields) >= i, F.element_at(fields, i))
        cols.append(F.when(raw == null_token, F.lit(None)).otherwise(raw).try_cast(f.dataType).alias(f.name))
    return spark.read.option("lineSep", "\n").text(path).select(*cols)
