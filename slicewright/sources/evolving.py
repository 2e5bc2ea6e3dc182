"""Parquet tables whose columns are renamed, widened and added over time.

Every layout has its own folder ``layout=<n>``, and ``_layouts`` records each one's
schema and which columns it renamed. An append under a changed schema opens a new
layout and never touches earlier files. Reading brings all rows to the newest one.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sinks import SchemaMismatch, existing_schema

# Types that hold every value of the type before them.
_WIDER = [(T.ByteType, T.ShortType, T.IntegerType, T.LongType), (T.FloatType, T.DoubleType), (T.IntegerType, T.DoubleType)]


def widened(old: T.DataType, new: T.DataType, where: str) -> T.DataType:
    """The type of a column that held ``old`` and now gets ``new``; raises
    ``SchemaMismatch`` where old values would not fit. Struct fields may be added, and
    fields and columns that are missing from new data stay, as null."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        before, now = ({f.name: f.dataType for f in s.fields} for s in (old, new))
        kept = [T.StructField(n, widened(before[n], t, f"{where}.{n}") if n in before else t) for n, t in now.items()]
        return T.StructType(kept + [T.StructField(n, t) for n, t in before.items() if n not in now])
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(widened(old.elementType, new.elementType, f"{where}[]"))
    if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        fits = new.scale >= old.scale and new.precision - new.scale >= old.precision - old.scale
    else:
        fits = old == new or any(type(old) in chain and type(new) in chain[chain.index(type(old)):] for chain in _WIDER if type(old) in chain)
    if not fits:
        raise SchemaMismatch(f"{where} can't change from {old.simpleString()} to {new.simpleString()} without loss")
    return new


def _converted(value: Column, old: T.DataType, new: T.DataType) -> Column:
    """``value`` as the wider type; added struct fields are null, and a null struct stays null."""
    if isinstance(new, T.StructType):
        before = {f.name: f.dataType for f in old.fields}
        fields = [(_converted(value[f.name], before[f.name], f.dataType) if f.name in before else F.lit(None).cast(f.dataType)).alias(f.name) for f in new.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(new, T.ArrayType):
        return F.transform(value, lambda x: _converted(x, old.elementType, new.elementType))
    return value.cast(new)


def _layouts(spark: SparkSession, root: str) -> list[tuple[int, T.StructType, dict[str, str]]]:
    """Number, schema and renamed columns (old to new) of each layout: one row per change of schema."""
    if existing_schema(spark, f"{root}/_layouts") is None:
        return []
    rows = spark.read.parquet(f"{root}/_layouts").orderBy("layout").collect()
    return [(r.layout, T.StructType.fromJson(json.loads(r.schema)), json.loads(r.renamed)) for r in rows]


def append_evolving(df: DataFrame, root: str, renamed: dict[str, str] | None = None) -> None:
    """Append ``df`` to the table at ``root``, whose schema may have changed.

    ``renamed`` maps old column names to new ones. Columns may be added, left out or
    widened; a column that can't be widened without loss is refused before anything
    is written.
    """
    spark, layouts, renamed = df.sparkSession, _layouts(df.sparkSession, root), renamed or {}
    number, schema = 1, df.schema
    if layouts:
        number, current, _ = layouts[-1]
        if unknown := set(renamed) - set(current.names):
            raise SchemaMismatch(f"no columns {sorted(unknown)} to rename")
        names = [renamed.get(f.name, f.name) for f in current.fields]
        if len(set(names)) < len(names):
            raise SchemaMismatch("two columns would have one name")
        schema = widened(T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, current.fields)]), df.schema, "table")
        number += bool(renamed) or schema.simpleString() != current.simpleString()
    if not layouts or number > layouts[-1][0]:
        entry = [(number, schema.json(), json.dumps(renamed))]
        spark.createDataFrame(entry, "layout int, schema string, renamed string").write.mode("append").parquet(f"{root}/_layouts")
    here = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(*[(_converted(F.col(f"`{f.name}`"), here[f.name], f.dataType) if f.name in here else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])
    rows.write.mode("append").parquet(f"{root}/layout={number}")


def read_evolving(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the table at ``root`` in its newest layout."""
    layouts = _layouts(spark, root)
    newest, parts = layouts[-1][1], []
    for at, (number, schema, _) in enumerate(layouts):
        if existing_schema(spark, f"{root}/layout={number}") is None:
            continue  # an append that stopped before it wrote any row
        names = {f.name: f.name for f in schema.fields}
        for _, _, renamed in layouts[at + 1:]:
            names = {old: renamed.get(now, now) for old, now in names.items()}
        old = {names[f.name]: f for f in schema.fields}
        rows = spark.read.schema(schema).parquet(f"{root}/layout={number}")
        parts.append(rows.select(*[
            (_converted(F.col(f"`{old[f.name].name}`"), old[f.name].dataType, f.dataType) if f.name in old else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in newest.fields]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], newest)
