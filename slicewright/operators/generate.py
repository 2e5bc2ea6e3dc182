"""Fill tables from a column spec.

Rows are coordinates ``(slice, row)`` produced by ``spark.range`` or by slice
expansion; every column is a repeatable function of them. Dispatch, first match
wins:

1. a named generator rule (``int_<lo>_<hi>``);
2. declared type exactly ``BIGINT``, ``BOOLEAN``, ``DATE`` or ``DATETIME``;
3. for text columns, by case-sensitive name: ``sob`` gives the slice id, ``id``
   or ``ID`` a hashed dictionary word, ``name`` or ``family`` a person name, and
   anything else a space followed by one dictionary word;
4. other declared types by their Spark type: integers within the type's range,
   decimals and doubles 100..1000 at the type's decimal scale, timestamps and
   dates as above. A type with no rule raises.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import generators as G
from ..functions.draws import permuted
from ..sources.specs import ColumnSpec
from ..sources.vocabulary import Vocabulary
from .indexing import with_running_offset

SLICE = "_sw_slice"
ROW = "_sw_row"

ROWS_PER_TASK = 2_000_000
ROWS_PER_CHUNK = 500_000

_TYPE_RANGES = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (100, 1000),
}


def partitions_for(spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks for ``n_rows`` generated rows: at most ``rows_per_task`` each, and
    enough tasks to use the cluster once there are more than a few thousand rows."""
    by_size = math.ceil(n_rows / rows_per_task) if n_rows else 1
    parallel = spark.sparkContext.defaultParallelism
    by_cores = min(parallel, math.ceil(n_rows / 50_000)) if n_rows else 1
    return max(1, by_size, by_cores)


def base_rows(spark: SparkSession, n_rows: int, slice_id: str, start: int = 0) -> DataFrame:
    """Coordinates for rows ``start .. start+n_rows-1`` of one slice."""
    if n_rows < 0:
        raise ValueError("row count must not be negative")
    parts = partitions_for(spark, n_rows)
    return spark.range(start, start + n_rows, 1, parts).select(
        F.lit(str(slice_id)).alias(SLICE), F.col("id").alias(ROW)
    )


def expand_slices(plan: DataFrame, slice_col: str = "slice_id", count_col: str = "row_count",
                  rows_per_chunk: int = ROWS_PER_CHUNK, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Coordinates for every row of every slice of a plan ``(slice, count)``.

    A slice is cut into chunks of at most ``rows_per_chunk`` rows. The chunks, in
    order, are dealt to tasks by the rows before them, so every task makes about
    as many rows, however large or small the slices are, and neighbouring chunks
    share a task. Only then is each chunk exploded into rows. Slices with a count
    of zero get no rows; negative counts raise.
    """
    spark = plan.sparkSession
    plan = plan.select(F.col(slice_col).cast("string").alias(SLICE), F.col(count_col).cast("long").alias("_sw_n"))
    stats = plan.agg(F.min("_sw_n").alias("lo"), F.sum("_sw_n").alias("total")).first()
    if stats["lo"] is not None and stats["lo"] < 0:
        raise ValueError("slice plan holds a negative row count")
    total = int(stats["total"] or 0)
    c = int(rows_per_chunk)
    chunks = plan.where(F.col("_sw_n") > 0).select(
        SLICE, "_sw_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(_sw_n - 1) div {c}"))).alias("_sw_chunk"),
    )
    tasks = partitions_for(spark, total, rows_per_task)
    chunks = chunks.withColumn("_sw_rows", F.least(F.lit(c).cast("long"), F.col("_sw_n") - F.col("_sw_chunk") * c))
    chunks = with_running_offset(chunks, [SLICE, "_sw_chunk"], "_sw_rows", "_sw_before")
    task = F.floor(F.col("_sw_before") * tasks / F.lit(max(total, 1))).cast("int")
    chunks = chunks.repartitionById(tasks, F.least(task, F.lit(tasks - 1)))
    first = F.col("_sw_chunk") * c
    last = F.least(first + c, F.col("_sw_n")) - 1
    return chunks.select(SLICE, F.explode(F.sequence(first, last)).alias(ROW))


def _rule_range(generator: str) -> tuple[int, int] | None:
    m = re.fullmatch(r"int_(-?\d+)_(-?\d+)", generator or "")
    return (int(m.group(1)), int(m.group(2))) if m else None


def _scaled(seed, name, s, r, dtype) -> Column:
    """100..1000 divided by a power of ten: by the type's decimal places, or by
    more where four digits wouldn't fit before the point."""
    places = max(dtype.scale, 4 - (dtype.precision - dtype.scale)) if isinstance(dtype, T.DecimalType) else 2
    units = G.gen_int(seed, name, s, r, 100, 1000)
    return (units.cast(T.DecimalType(38, 0)) / F.lit(10**places)).cast(dtype)


def column_rule(c: ColumnSpec) -> str:
    """The name of the rule that fills a spec column."""
    if c.generator and c.generator != "randomize":
        if _rule_range(c.generator):
            return "int_range"
        raise ValueError(f"unknown generator rule {c.generator!r} for column {c.name!r}")
    exact = {"BIGINT": "int", "BOOLEAN": "boolean", "DATE": "date", "DATETIME": "timestamp"}
    if c.data_type in exact:
        return exact[c.data_type]
    dtype = c.spark_type
    if isinstance(dtype, T.StringType):
        if "sob" in c.name:
            return "slice"
        if "id" in c.name or "ID" in c.name:
            return "hashed_id"
        if "name" in c.name or "family" in c.name:
            return "person_name"
        return "word"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return "timestamp"
    if isinstance(dtype, tuple(_TYPE_RANGES)):
        return "int_type"
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return "scaled"
    raise ValueError(f"no generator rule for {c.data_type!r}")


def fill_spec(base: DataFrame, spec: list[ColumnSpec], vocab: Vocabulary | None, seed: int = G.DEFAULT_SEED,
              as_of=G.DEFAULT_AS_OF, fit_length: bool = False, keep_coordinates: bool = False,
              number: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add one column per spec entry to rows ``(SLICE, ROW)``; spec order, declared types.

    With ``number``, a row number that no two rows of any slice share, columns that
    the spec declares unique get values without repeats (``row_number_over`` makes
    one for a known list of slices). ``keep`` names further columns to carry along.
    """
    s, r = F.col(SLICE), F.col(ROW)
    df = base
    exprs = []
    for c in spec:
        rule = column_rule(c)
        dtype = c.spark_type
        name = c.name
        if number is not None and c.is_unique and rule != "slice":
            value = unique_value(c, seed, number)
        elif rule == "int_range":
            lo, hi = _rule_range(c.generator)
            value = G.gen_int(seed, name, s, r, lo, hi)
        elif rule == "int":
            value = G.gen_int(seed, name, s, r, 100, 1000)
        elif rule == "int_type":
            lo, hi = next(v for k, v in _TYPE_RANGES.items() if isinstance(dtype, k))
            value = G.gen_int(seed, name, s, r, lo, hi)
        elif rule == "scaled":
            value = _scaled(seed, name, s, r, dtype)
        elif rule == "boolean":
            value = G.gen_boolean(seed, name, s, r)
        elif rule == "date":
            value = G.gen_date(seed, name, s, r, as_of)
        elif rule == "timestamp":
            value = G.gen_timestamp(seed, name, s, r, as_of)
        elif rule == "slice":
            value = s
        elif rule == "person_name":
            value = G.gen_person_name(seed, name, s, r)
        elif rule in ("hashed_id", "word"):
            if vocab is None:
                raise ValueError(f"column {name!r} needs a dictionary")
            tmp = f"_sw_v{c.position}"
            field = "hashed" if rule == "hashed_id" else "spaced"
            df = vocab.lookup(df, G.word_draw(seed, name, s, r, vocab.size), field, tmp)
            value = F.col(tmp)
        else:
            raise AssertionError(rule)
        value = value.cast(dtype)
        if fit_length and c.length and isinstance(dtype, T.StringType):
            value = F.substring(value, 1, int(c.length))
        exprs.append(value.alias(name))
    coordinates = [SLICE, ROW] if keep_coordinates else []
    return df.select(*coordinates, *keep, *exprs)


def unique_value(c: ColumnSpec, seed: int, number: Column) -> Column:
    """A value of a text or integer column that no other row number gets."""
    if isinstance(c.spark_type, T.StringType):
        return G.gen_unique_text(seed, c.name, number, c.length)
    bits = {T.ByteType: 6, T.ShortType: 14, T.IntegerType: 30, T.LongType: 62}.get(type(c.spark_type))
    if bits is None:
        raise ValueError(f"column {c.name!r} of type {c.data_type} can't be filled without repeats")
    return permuted(seed, c.name, number, bits)


def row_number_over(slices: list[str]) -> Column:
    """A number for each row that is unique over all of ``slices`` and their batches."""
    place = F.array_position(F.array(*[F.lit(str(s)) for s in slices]), F.col(SLICE))
    return F.when(place > 0, F.col(ROW) * len(slices) + place - 1).otherwise(
        F.raise_error(F.concat(F.lit("not among the listed slices: "), F.col(SLICE))).cast("long"))


def add_words(base: DataFrame, vocab: Vocabulary, seed: int, column: str, k: int = 1, out: str = "value") -> DataFrame:
    """Add ``out``: ``k`` dictionary words drawn with replacement, each preceded by a space."""
    if k < 1:
        raise ValueError("k must be at least 1")
    s, r = F.col(SLICE), F.col(ROW)
    df = base
    parts = []
    for i in range(k):
        tmp = f"_sw_w{i}"
        df = vocab.lookup(df, G.word_draw(seed, column, s, r, vocab.size, i), "spaced", tmp)
        parts.append(F.col(tmp))
    return df.withColumn(out, F.concat(*parts)).drop(*[f"_sw_w{i}" for i in range(k)])
