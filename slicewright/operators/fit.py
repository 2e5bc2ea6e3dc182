"""Learn each column's value frequencies and draw new values that follow them.

All columns are fitted in one pass: every cell becomes a (column, value) pair,
with the value written as JSON text so that columns of any type share one
table, and one aggregation counts each pair. Within a column the values are
laid out on a line of length ``total`` (the row count), each owning the
interval ``[lo, lo + count)``; the layout order is the JSON text, which is as
good as any fixed order for sampling.

A generated cell draws a repeatable point ``u`` on that line and takes the
value whose interval holds it. The lookup is an equi-join on fixed-width
buckets of the line (each value is listed under every bucket its interval
touches) plus a range filter, so it needs no sort of the generated rows and no
cross join. A value that holds a large share of rows (a hot slice key) simply
spans many buckets, and the draws stay uniform over buckets, so neither side
of the join is skewed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.draws import uniform_index
from .indexing import with_running_offset

# Fitted columns with at most this many bucket entries are broadcast.
BROADCAST_MAX_ENTRIES = 2_000_000
# Buckets that are listed at once for a value that spans more of them.
BUCKETS_PER_RUN = 10_000


@dataclass
class FittedColumn:
    position: int
    name: str
    dtype: T.DataType
    total: int
    width: int
    broadcastable: bool


# Times keep their microseconds on the way through JSON.
EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass
class FittedTable:
    columns: list[FittedColumn]
    # _sw_c int, _sw_j string (value as JSON), _sw_lo long, _sw_hi long, _sw_bucket long
    table: DataFrame


def fit_table(df: DataFrame) -> FittedTable:
    """Value frequencies of every column (nulls included), as bucketed intervals."""
    names = df.columns
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_sw_c"), F.to_json(F.struct(F.col(f"`{n}`").alias("v")), EXACT_TIMES).alias("_sw_j"))
        for i, n in enumerate(names)
    ])).alias("_sw_p")).select("_sw_p._sw_c", "_sw_p._sw_j")
    freq = cells.groupBy("_sw_c", "_sw_j").agg(F.count(F.lit(1)).alias("_sw_n"))
    placed = with_running_offset(freq, ["_sw_c", "_sw_j"], "_sw_n", "_sw_at")
    per_column = placed.groupBy("_sw_c").agg(
        F.min("_sw_at").alias("_sw_start"), F.count(F.lit(1)).alias("k"), F.sum("_sw_n").alias("total")
    )
    stats = {r["_sw_c"]: r for r in per_column.collect()}
    if not stats:
        raise ValueError("cannot fit an empty table")
    columns = []
    widths = []
    for i, n in enumerate(names):
        k, total = int(stats[i]["k"]), int(stats[i]["total"])
        width = max(1, math.ceil(total / k))
        entries = 2 * k + total // width
        columns.append(FittedColumn(i, n, df.schema[n].dataType, total, width, entries <= BROADCAST_MAX_ENTRIES))
        widths.append((i, int(stats[i]["_sw_start"]), width))
    starts = df.sparkSession.createDataFrame(widths, "_sw_c int, _sw_start long, _sw_w long")
    lo = F.col("_sw_at") - F.col("_sw_start")
    hi = lo + F.col("_sw_n")
    # A hot value can touch most buckets of its column. They are listed in runs, so no row holds them all.
    runs = placed.join(F.broadcast(starts), "_sw_c").select(
        "_sw_c", "_sw_j", lo.alias("_sw_lo"), hi.alias("_sw_hi"), F.floor((hi - 1) / F.col("_sw_w")).cast("long").alias("_sw_last"),
        F.explode(F.expr(f"sequence(floor((_sw_at - _sw_start) / _sw_w), floor((_sw_at - _sw_start + _sw_n - 1) / _sw_w), {BUCKETS_PER_RUN}L)")).alias("_sw_first"),
    )
    run = F.sequence("_sw_first", F.least(F.col("_sw_first") + (BUCKETS_PER_RUN - 1), F.col("_sw_last")))
    table = runs.select("_sw_c", "_sw_j", "_sw_lo", "_sw_hi", F.explode(run).alias("_sw_bucket")).checkpoint(eager=True)
    return FittedTable(columns, table)


def draw_column(rows: DataFrame, fitted: FittedTable, column: FittedColumn, seed: int, slice_col: Column,
                row_col: Column) -> DataFrame:
    """Add column ``column.name`` drawn from its fitted frequencies."""
    u = f"_sw_u{column.position}"
    b = f"_sw_b{column.position}"
    side = fitted.table.where(F.col("_sw_c") == column.position).select(
        F.col("_sw_bucket").alias(b), F.col("_sw_lo").alias(f"{u}_lo"), F.col("_sw_hi").alias(f"{u}_hi"),
        F.col("_sw_j").alias(f"{u}_j"),
    )
    if column.broadcastable:
        side = F.broadcast(side)
    drawn = rows.withColumn(u, uniform_index(seed, f"fit:{column.name}", slice_col, row_col, column.total)).withColumn(
        b, F.floor(F.col(u) / column.width).cast("long")
    )
    joined = drawn.join(side, b).where((F.col(f"{u}_lo") <= F.col(u)) & (F.col(u) < F.col(f"{u}_hi")))
    value = F.from_json(F.col(f"{u}_j"), T.StructType([T.StructField("v", column.dtype)]), EXACT_TIMES)["v"]
    return joined.withColumn(column.name, value).drop(u, b, f"{u}_lo", f"{u}_hi", f"{u}_j")
