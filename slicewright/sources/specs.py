"""Column specs: the declared layout of a table to generate or to load.

A spec is a small ordered list of column declarations (name, declared type,
length, precision, constraint flags and a generator rule). It is metadata, like
a schema, so it is read once on the driver; its size is checked.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    name: str
    data_type: str
    length: int | None = None
    precision: int | None = None
    not_null: bool = False
    primary_key: bool = False
    is_unique: bool = False
    generator: str = "randomize"

    @property
    def spark_type(self) -> T.DataType:
        return declared_type(self.data_type, self.length, self.precision)

    @property
    def required(self) -> bool:
        """Declared not null, directly or as primary key."""
        return bool(self.not_null or self.primary_key)


def _norm(data_type: str) -> str:
    return re.sub(r"\s+", " ", data_type.strip().upper())


# Declared warehouse type names that hold text.
STRING_TYPES = {"CHARACTER VARYING", "VARCHAR", "CHARACTER", "CHAR", "TEXT", "STRING", "NVARCHAR", "BPCHAR"}

# Declared integer type names and their Spark types.
INTEGER_TYPES = {
    "BIGINT": T.LongType(),
    "INT8": T.LongType(),
    "INTEGER": T.IntegerType(),
    "INT": T.IntegerType(),
    "INT4": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "INT2": T.ShortType(),
    "TINYINT": T.ByteType(),
}


def declared_type(data_type: str, length: int | None = None, precision: int | None = None) -> T.DataType:
    """Map a declared type to a Spark type; unknown types raise ``ValueError``.

    ``DATETIME`` and ``TIMESTAMP`` carry no zone and map to ``TimestampNTZType``.
    ``DECIMAL`` takes ``length`` as precision and ``precision`` as scale, the
    way the column specs record them.
    """
    base = _norm(data_type)
    inline = re.match(r"^([A-Z ]+?)\s*\((\d+)(?:\s*,\s*(\d+))?\)$", base)
    if inline:
        base = inline.group(1).strip()
        length = int(inline.group(2))
        if inline.group(3) is not None:
            precision = int(inline.group(3))
    if base in STRING_TYPES:
        return T.StringType()
    if base in INTEGER_TYPES:
        return INTEGER_TYPES[base]
    if base in ("BOOLEAN", "BOOL"):
        return T.BooleanType()
    if base == "DATE":
        return T.DateType()
    if base in ("DATETIME", "TIMESTAMP", "TIMESTAMP WITHOUT TIME ZONE"):
        return T.TimestampNTZType()
    if base in ("TIMESTAMPTZ", "TIMESTAMP WITH TIME ZONE"):
        return T.TimestampType()
    if base in ("DECIMAL", "NUMERIC"):
        return T.DecimalType(int(length or 10), int(precision or 0))
    if base in ("DOUBLE", "DOUBLE PRECISION", "FLOAT8", "FLOAT"):
        return T.DoubleType()
    if base in ("REAL", "FLOAT4"):
        return T.FloatType()
    raise ValueError(f"unsupported declared type: {data_type!r}")


def spec_schema(spec: list[ColumnSpec]) -> T.StructType:
    """The Spark schema a spec declares, in position order."""
    return T.StructType(
        [T.StructField(c.name, c.spark_type, nullable=not c.required) for c in spec]
    )


def load_spec(column_specs: DataFrame, spec_name: str) -> list[ColumnSpec]:
    """Read one spec from a column-spec table, ordered by position."""
    rows = (
        column_specs.where(F.col("spec_name") == spec_name)
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no column spec named {spec_name!r}")
    return [
        ColumnSpec(
            position=int(r["position"]),
            name=r["name"],
            data_type=r["data_type"],
            length=None if r["length"] is None else int(r["length"]),
            precision=None if r["precision"] is None else int(r["precision"]),
            not_null=bool(r["not_null"]),
            primary_key=bool(r["primary_key"]),
            is_unique=bool(r["is_unique"]),
            generator=r["generator"] or "randomize",
        )
        for r in rows
    ]


def spec_column(column_specs: DataFrame, spec_name: str, position: int) -> ColumnSpec:
    """One column of a spec, by 1-based position."""
    for c in load_spec(column_specs, spec_name):
        if c.position == position:
            return c
    raise ValueError(f"spec {spec_name!r} has no column at position {position}")


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.LongType):
        return "BIGINT"
    if isinstance(dt, T.IntegerType):
        return "INTEGER"
    if isinstance(dt, T.ShortType):
        return "SMALLINT"
    if isinstance(dt, T.ByteType):
        return "TINYINT"
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dt, T.DateType):
        return "DATE"
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return "DATETIME"
    if isinstance(dt, T.StringType):
        return "CHARACTER VARYING"
    if isinstance(dt, T.DecimalType):
        return "DECIMAL"
    if isinstance(dt, T.DoubleType):
        return "DOUBLE"
    if isinstance(dt, T.FloatType):
        return "REAL"
    raise ValueError(f"no generator rule for column type {dt.simpleString()}")


def spec_from_values(df: DataFrame, spec_name: str) -> DataFrame:
    """A column spec, one row per column, that the rows of ``df`` satisfy.

    Strings are declared as long as their longest value, at least 1 character; a
    column is not null or unique if its values are; the first column that is both
    is the primary key. In an empty table every column is both.

    Cells are counted by column and value before anything is known of a column,
    so a frequent value shrinks to one row per task before the shuffle.
    """
    declared = df.sparkSession.createDataFrame(
        [(c.position, c.name, c.data_type, c.length, c.precision) for c in spec_from_schema(df.schema)],
        "position int, name string, data_type string, declared int, precision int")
    cells = df.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])).alias("at", "value"))
    values = cells.groupBy("at", "value").agg(F.count(F.lit(1)).alias("uses"))
    found = values.groupBy((F.col("at") + 1).alias("position")).agg(
        F.max(F.length("value")).alias("longest"), F.bool_or(F.col("value").isNull()).alias("has_null"),
        F.max(F.when(F.col("value").isNotNull(), F.col("uses"))).alias("most_uses"))
    is_text = F.col("data_type") == "CHARACTER VARYING"
    spec = declared.join(found, "position", "left").select(
        F.lit(spec_name).alias("spec_name"), "position", "name", "data_type",
        F.when(is_text, F.greatest(F.coalesce("longest", F.lit(1)), F.lit(1))).otherwise(F.col("declared")).alias("length"),
        "precision", (~F.coalesce("has_null", F.lit(False))).alias("not_null"),
        (F.coalesce("most_uses", F.lit(1)) <= 1).alias("is_unique"))
    # One row per column, so the window over all of them is small.
    key = F.min(F.when(F.col("not_null") & F.col("is_unique"), F.col("position"))).over(Window.partitionBy("spec_name"))
    return spec.withColumn("primary_key", F.coalesce(F.col("position") == key, F.lit(False))).select(
        "spec_name", "position", "name", "data_type", "length", "precision", "not_null", "primary_key", "is_unique",
        F.lit("randomize").alias("generator"))


def spec_from_schema(schema: T.StructType) -> list[ColumnSpec]:
    """A spec shaped like an existing table's schema; types without a rule raise."""
    spec = []
    for i, f in enumerate(schema.fields, start=1):
        name = _type_name(f.dataType)
        length = precision = None
        if isinstance(f.dataType, T.DecimalType):
            length, precision = f.dataType.precision, f.dataType.scale
        spec.append(ColumnSpec(position=i, name=f.name, data_type=name, length=length, precision=precision))
    return spec
