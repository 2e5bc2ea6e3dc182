"""Tables laid out so that rows are found by any of several keys without reading most files.

The rows lie in a grid of folders, with one side for each key and a key's hash as
the position on its side. A value of a key can only be in one line of the grid, so
with two keys and N files a lookup opens about the square root of N. Inside a file
the rows are sorted by the first key, and Bloom filters for every key let the reader
skip parts of files that hold none of the values.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sinks import read_with_schema

ROWS_PER_FILE = 1_000_000
MIN_SIDE = 6  # folders along each side of a small table's grid


def _line(key: str) -> str:
    return f"{key}_line"


def _place(value: Column, side: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(side)).cast("int")


def write_for_lookups(df: DataFrame, path: str, keys: list[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a new table for lookups by each of ``keys``.

    Rows without a value for a key are spread over its side, as no lookup looks for
    them. A value with very many rows fills its line of the grid, whose folders then
    hold several files of ``rows_per_file`` rows, written by several tasks.
    """
    rows = df.count()
    side = max(MIN_SIDE, math.ceil((rows / rows_per_file) ** (1 / len(keys))))
    spread = F.xxhash64(*keys, F.lit("spread"))
    # The side's length goes into the files with the schema, where lookups find it.
    stored = df.select(*(F.col(c).alias(c, metadata={"side": side}) if c in keys else F.col(c) for c in df.columns))
    lines = [_line(k) for k in keys]
    for key, line in zip(keys, lines):
        stored = stored.withColumn(line, F.when(F.col(key).isNotNull(), _place(F.col(key), side)).otherwise(_place(spread, side)))
    stored = stored.hint("rebalance", *lines).sortWithinPartitions(*lines, keys[0])
    w = stored.write.mode("errorifexists").partitionBy(*lines).option("maxRecordsPerFile", rows_per_file)
    for key in keys:
        w = w.option(f"parquet.bloom.filter.enabled#{key}", "true")
        w = w.option(f"parquet.bloom.filter.expected.ndv#{key}", max(1_000, min(rows_per_file, 2 * rows // side ** len(keys))))
    w.parquet(path)


def look_up(spark: SparkSession, path: str, wanted: dict[str, list]) -> DataFrame:
    """Every row of a table written by ``write_for_lookups`` that has one of the
    wanted values in any of the named keys, once for each time it was written.

    ``wanted`` maps keys to values. Null is no value and finds nothing.
    """
    written = spark.read.parquet(path).schema
    # Without the notes on the grid.
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in written])
    table = read_with_schema(spark, path, schema)
    in_lines, matches = [F.lit(False)], [F.lit(False)]
    for key, values in wanted.items():
        values = sorted({v for v in values if v is not None})
        if values:
            typed = [F.lit(v).cast(schema[key].dataType) for v in values]
            in_lines.append(F.col(_line(key)).isin([_place(v, written[key].metadata["side"]) for v in typed]))
            matches.append(F.col(key).isin(typed))
    found = table.where(reduce(or_, in_lines)).where(reduce(or_, matches))
    return found.drop(*(_line(f.name) for f in written if "side" in f.metadata))
