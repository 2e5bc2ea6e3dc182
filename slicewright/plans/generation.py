"""Synthetic table generation jobs.

Each job reads its column spec and dictionary from tables, builds rows as
column expressions over ``spark.range`` or an expanded slice plan, and writes
them in one Spark job. Row counts default to the size of the staged
``property_views`` table, so generated volume follows the data it imitates.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import generators as G
from ..operators import sinks
from ..operators.generate import ROW, SLICE, add_words, base_rows, expand_slices, fill_spec, partitions_for, row_number_over
from ..session import read_table, scratch_path, unique_name
from ..sources import catalog
from ..sources.rows import rows_with_schema
from ..sources.slice_plan import parse_slice_plan, slice_totals
from ..sources.specs import ColumnSpec, load_spec, spec_column, spec_from_schema, spec_schema
from ..sources.vocabulary import Vocabulary

SEED = G.DEFAULT_SEED
AS_OF = G.DEFAULT_AS_OF
STAGED = "property_views"
# Writing into many folders sorts each task's rows by folder; so many fit in memory.
ROWS_PER_SORTED_TASK = 500_000


def staged_row_count(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the staged ``property_views`` table, the default generation size."""
    return read_table(spark, tables_dir, STAGED).count()


def generation_inputs(spark: SparkSession, tables_dir: str, spec_name: str = STAGED):
    spec = load_spec(read_table(spark, tables_dir, "column_specs"), spec_name)
    vocab = Vocabulary.from_table(read_table(spark, tables_dir, "vocab_words"))
    return spec, vocab


def generate_rows(spark: SparkSession, spec: list[ColumnSpec], vocab: Vocabulary | None, slice_id: str,
                  n_rows: int, seed: int = SEED, as_of=AS_OF, start: int = 0, fit_length: bool = False,
                  slices: list[str] | None = None) -> DataFrame:
    """Rows ``start .. start+n_rows-1`` of one slice under a spec. With ``slices``,
    all slices that the table will ever have, columns declared unique hold no value
    twice in the whole table; without it they are drawn like any other."""
    number = row_number_over(slices) if slices else None
    return fill_spec(base_rows(spark, n_rows, slice_id, start), spec, vocab, seed, as_of, fit_length, number=number)


def generate_plan_rows(plan: DataFrame, spec: list[ColumnSpec], vocab: Vocabulary | None, seed: int = SEED,
                       as_of=AS_OF) -> DataFrame:
    """Rows for every slice of a plan ``(slice_id, row_count)``; big slices span many tasks."""
    return fill_spec(expand_slices(plan), spec, vocab, seed, as_of)


# --- one slice -------------------------------------------------------------------------------

def generate_slice_to_parquet(spark: SparkSession, spec: list[ColumnSpec], vocab: Vocabulary, target: str,
                              slice_id: str, n_rows: int, seed: int = SEED, as_of=AS_OF,
                              fit_length: bool = False) -> DataFrame:
    """Append one generated slice to a Parquet folder and read the folder back.
    With ``fit_length`` strings are cut to their declared lengths, as a
    warehouse load of the declared column types requires."""
    df = generate_rows(spark, spec, vocab, slice_id, n_rows, seed, as_of, fit_length=fit_length)
    sinks.append_parquet(df, target)
    return sinks.read_with_schema(spark, target, spec_schema(spec))


def generate_slice_parquet(spark: SparkSession, tables_dir: str, target: str | None = None,
                           spec_name: str = STAGED, slice_id: str = "0", n_rows: int | None = None,
                           seed: int = SEED, as_of=AS_OF, fit_length: bool = False) -> DataFrame:
    """Fill one slice from a column spec and append it to a Parquet folder for a bulk load."""
    spec, vocab = generation_inputs(spark, tables_dir, spec_name)
    n = staged_row_count(spark, tables_dir) if n_rows is None else n_rows
    target = target or scratch_path(spark, "slice")
    return generate_slice_to_parquet(spark, spec, vocab, target, slice_id, n, seed, as_of, fit_length)


# --- many slices -----------------------------------------------------------------------------

def generate_equal_slices(spark: SparkSession, tables_dir: str, target: str | None = None, first: int = 1,
                          count: int = 10, rows_per_slice: int | None = None, seed: int = SEED,
                          as_of=AS_OF, spec_name: str = STAGED) -> DataFrame:
    """Generate ``count`` slices of ``rows_per_slice`` rows in one job, each in
    its own ``slice-NNN`` folder; report rows found per folder."""
    spec, vocab = generation_inputs(spark, tables_dir, spec_name)
    if rows_per_slice is None:
        rows_per_slice = math.ceil(staged_row_count(spark, tables_dir) / count)
    n = int(rows_per_slice)
    target = target or scratch_path(spark, "equal-slices")
    total = count * n
    coords = spark.range(0, total, 1, partitions_for(spark, total)).select(
        (F.lit(int(first)) + F.floor(F.col("id") / n)).cast("long").cast("string").alias(SLICE),
        F.pmod(F.col("id"), F.lit(n)).alias(ROW),
    )
    rows = fill_spec(coords, spec, vocab, seed, as_of, keep_coordinates=True)
    rows = rows.withColumn("folder", F.format_string("slice-%03d", F.col(SLICE).cast("long"))).drop(SLICE, ROW)
    rows.write.mode("errorifexists").partitionBy("folder").parquet(target)
    schema = T.StructType(spec_schema(spec).fields + [T.StructField("folder", T.StringType())])
    back = sinks.read_with_schema(spark, target, schema)
    sob = next((c.name for c in spec if "sob" in c.name), None)
    return back.groupBy(F.col(sob).alias("sob"), "folder").agg(F.count(F.lit(1)).alias("row_count"))


def plan_slices(spark: SparkSession, tables_dir: str, plan_id: int | None = None) -> DataFrame:
    """Summed row counts per slice of one slice plan (the first plan by id if none given)."""
    lines = read_table(spark, tables_dir, "slice_plans")
    if plan_id is None:
        plan_id = lines.agg(F.min("plan_id")).first()[0]
    good, _ = parse_slice_plan(lines.where(F.col("plan_id") == plan_id))
    return slice_totals(good)


def write_slices(spark: SparkSession, plan: DataFrame, spec: list[ColumnSpec], vocab: Vocabulary, target: str,
                 seed: int = SEED, as_of=AS_OF, mode: str = "errorifexists") -> None:
    """Generate every slice of ``plan`` and write Parquet partitioned by the slice column."""
    sob = next(c.name for c in spec if "sob" in c.name)
    rows = generate_plan_rows(plan, spec, vocab, seed, as_of)
    if mode == "dynamic":
        sinks.overwrite_partitions(rows, target, [sob])
    else:
        rows.write.mode(mode).partitionBy(sob).parquet(target)


def read_slices(spark: SparkSession, spec: list[ColumnSpec], target: str) -> DataFrame:
    return sinks.read_with_schema(spark, target, spec_schema(spec))


def generate_skewed_slices(spark: SparkSession, tables_dir: str, plan_id: int | None = None,
                           target: str | None = None, seed: int = SEED, as_of=AS_OF,
                           spec_name: str = STAGED) -> DataFrame:
    """Generate slices sized by a slice distribution plan, reproducing key skew."""
    spec, vocab = generation_inputs(spark, tables_dir, spec_name)
    plan = plan_slices(spark, tables_dir, plan_id)
    target = target or scratch_path(spark, "skewed-slices")
    write_slices(spark, plan, spec, vocab, target, seed, as_of)
    back = read_slices(spark, spec, target)
    return back.groupBy("sob").agg(F.count(F.lit(1)).alias("row_count"))


def write_all_plans(spark: SparkSession, totals: DataFrame, spec: list[ColumnSpec], vocab: Vocabulary, target: str,
                    seed: int = SEED, as_of=AS_OF) -> None:
    """Generate every slice of many plans ``(plan_id, slice_id, row_count)`` in one
    job and write Parquet in ``plan_id=/<slice column>=`` folders.

    A slice's place in the generator is its plan and its id, so equal ids in two
    plans give different rows. Slices are dealt to tasks by rows, in order: a large
    one spans many tasks, and a task with many small ones finishes one folder after
    the other, with one file open at a time.
    """
    sob = next(c.name for c in spec if "sob" in c.name)
    place = F.concat_ws("/", F.col("plan_id"), F.col("slice_id"))
    coords = expand_slices(totals.select(place.alias("slice_id"), "row_count"), rows_per_task=ROWS_PER_SORTED_TASK)
    rows = fill_spec(coords, spec, vocab, seed, as_of, keep_coordinates=True)
    rows = rows.withColumn("plan_id", F.substring_index(SLICE, "/", 1).cast("long")).withColumn(sob, F.substring_index(SLICE, "/", -1))
    rows.drop(SLICE, ROW).write.mode("errorifexists").partitionBy("plan_id", sob).parquet(target)


def slice_plan_generation_all(spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = SEED,
                              as_of=AS_OF, spec_name: str = STAGED) -> DataFrame:
    """Generate all slices of all slice plans at their full row counts; report the
    rows found per plan and slice. Lines that don't parse are written to
    ``<target>-quarantine``."""
    spec, vocab = generation_inputs(spark, tables_dir, spec_name)
    target = target or scratch_path(spark, "all-plans")
    good, bad = parse_slice_plan(read_table(spark, tables_dir, "slice_plans"))
    bad.write.mode("errorifexists").parquet(f"{target}-quarantine")
    totals = good.groupBy("plan_id", "slice_id").agg(F.sum("row_count").alias("row_count"))
    write_all_plans(spark, totals, spec, vocab, target, seed, as_of)
    return read_all_plans(spark, spec, target).groupBy("plan_id", "sob").agg(F.count(F.lit(1)).alias("row_count"))


def read_all_plans(spark: SparkSession, spec: list[ColumnSpec], target: str) -> DataFrame:
    """The written plans: the spec's columns and ``plan_id``."""
    return sinks.read_with_schema(spark, target, T.StructType([*spec_schema(spec).fields, T.StructField("plan_id", T.LongType())]))


def staged_slice_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-null slice of the staged table: a plan sized like production."""
    staged = read_table(spark, tables_dir, STAGED)
    return (
        staged.where(F.col("sob").isNotNull())
        .groupBy(F.col("sob").alias("slice_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def slice_replay_stats(spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = SEED,
                       as_of=AS_OF) -> DataFrame:
    """Regenerate a table whose slices are sized like the staged rows per slice,
    write it partitioned by slice, read it back and report each slice."""
    spec, vocab = generation_inputs(spark, tables_dir, STAGED)
    target = target or scratch_path(spark, "replay")
    write_slices(spark, staged_slice_plan(spark, tables_dir), spec, vocab, target, seed, as_of)
    back = read_slices(spark, spec, target)
    return back.groupBy("sob").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_logged_in")).alias("logged_in_rows"),
        F.sum("page_views").cast("long").alias("total_page_views"),
    )


def rerun_slices(spark: SparkSession, spec: list[ColumnSpec], vocab: Vocabulary, target: str, slices: DataFrame,
                 rows_per_slice: int, seed: int = SEED, as_of=AS_OF) -> None:
    """Regenerate the slices listed in ``slices`` (column ``slice_id``) with
    ``rows_per_slice`` rows each, replacing only their folders. With 0 rows
    these slices hold no data files afterwards."""
    if rows_per_slice == 0:
        sob = next(c.name for c in spec if "sob" in c.name)
        # One value per folder.
        chosen = [r.slice_id for r in slices.select("slice_id").distinct().collect()]
        return sinks.empty_partitions(spark, target, sob, chosen)
    plan = slices.select("slice_id", F.lit(int(rows_per_slice)).cast("long").alias("row_count"))
    write_slices(spark, plan, spec, vocab, target, seed, as_of, mode="dynamic")


# --- positional binding, text load, batches ----------------------------------------------------

def bind_by_position(df: DataFrame, target_spec: list[ColumnSpec]) -> DataFrame:
    """Rename and cast columns by position to another spec's names and types."""
    if len(df.columns) != len(target_spec):
        raise ValueError("column counts differ")
    return df.select(*[F.col(src).cast(t.spark_type).alias(t.name) for src, t in zip(df.columns, target_spec)])


def generate_positional_partitioned(spark: SparkSession, tables_dir: str, n_rows: int | None = None,
                                    slice_id: str = "0", seed: int = SEED, as_of=AS_OF,
                                    partition_col: str = "Col3", target: str | None = None,
                                    source_spec: str = STAGED, target_spec: str = "positional") -> DataFrame:
    """Generate by one spec, bind by position to another, write partitioned by a column."""
    specs = read_table(spark, tables_dir, "column_specs")
    src = load_spec(specs, source_spec)
    dst = load_spec(specs, target_spec)
    vocab = Vocabulary.from_table(read_table(spark, tables_dir, "vocab_words"))
    n = staged_row_count(spark, tables_dir) if n_rows is None else n_rows
    # Target columns with a rule of their own (such as int_1_100) keep that rule.
    mixed = [d if (d.generator or "randomize") != "randomize" else s for s, d in zip(src, dst)]
    rows = bind_by_position(generate_rows(spark, mixed, vocab, slice_id, n, seed, as_of), dst)
    target = target or scratch_path(spark, "positional")
    sinks.append_parquet(rows, target, partition_by=[partition_col])
    return sinks.read_with_schema(spark, target, spec_schema(dst))


def generate_tsv_load_table(spark: SparkSession, tables_dir: str, n_rows: int | None = None, slice_id: str = "0",
                            seed: int = SEED, as_of=AS_OF, table: str | None = None,
                            text_root: str | None = None, table_location: str | None = None) -> DataFrame:
    """Generate rows, save them as tab-separated text, load that text into a
    catalog table (created if missing) and read the table back."""
    spec, vocab = generation_inputs(spark, tables_dir, STAGED)
    n = staged_row_count(spark, tables_dir) if n_rows is None else n_rows
    schema = spec_schema(spec)
    table = table or unique_name("generated")
    text_root = text_root or scratch_path(spark, "tsv")
    load_dir = f"{text_root}/load-{uuid.uuid4().hex[:12]}"
    rows = generate_rows(spark, spec, vocab, slice_id, n, seed, as_of)
    sinks.write_delimited(rows, load_dir, sep="\t", header=False, mode="append", null_value="\\N")
    catalog.create_table_if_missing(spark, table, schema, table_location or scratch_path(spark, "table"))
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    sinks.read_delimited(spark, load_dir, nullable, sep="\t", null_value="\\N").write.insertInto(table)
    return spark.table(table)


def generate_in_batches(spark: SparkSession, spec: list[ColumnSpec], vocab: Vocabulary, target: str, n_rows: int,
                        batch_size: int = 100_000, slice_id: str = "0", seed: int = SEED, as_of=AS_OF,
                        max_batches: int | None = None, slices: list[str] | None = None) -> int:
    """Append batches of ``batch_size`` rows until ``n_rows`` are written.

    Batch j holds rows ``j*b .. min((j+1)*b, N)-1`` in folder ``batch=j``; it is
    written with dynamic partition overwrite, so a batch cut short by a stop is
    replaced, never doubled. Completed batches are recorded in a ledger beside
    the data with their settings, and a restart continues after them. Asking for
    more rows later completes a short last batch; asking for fewer, or with
    another batch size, slice, seed or date, is refused. ``max_batches`` stops early.
    ``slices`` makes unique columns unique, as in ``generate_rows``.
    Returns the number of batches written by this call.
    """
    if batch_size < 1:
        raise ValueError("batch size must be positive")
    ledger = f"{target}/_batches"
    settings = f"batch_size={batch_size} slice={slice_id} seed={seed} as_of={as_of}"
    done = {}
    if sinks.existing_schema(spark, ledger) is not None:
        entries = spark.read.parquet(ledger)
        if not entries.where(F.col("settings") != settings).isEmpty():
            raise ValueError(f"{target} was begun with other settings than {settings}")
        done = {r["batch"]: r["rows"] for r in entries.groupBy("batch").agg(F.max("rows").alias("rows")).collect()}
        if sum(done.values()) > n_rows:
            raise ValueError(f"{target} already has more than {n_rows} rows")
    written = 0
    for j in range(math.ceil(n_rows / batch_size)):
        size = min(batch_size, n_rows - j * batch_size)
        if done.get(j) == size:
            continue
        if max_batches is not None and written >= max_batches:
            break
        rows = generate_rows(spark, spec, vocab, slice_id, size, seed, as_of, start=j * batch_size, slices=slices)
        sinks.overwrite_partitions(rows.withColumn("batch", F.lit(j)), target, ["batch"])
        spark.createDataFrame([(j, size, settings)], "batch int, rows long, settings string").write.mode("append").parquet(ledger)
        written += 1
    return written


def gen_batches_resume(spark: SparkSession, tables_dir: str, n_rows: int | None = None, batch_size: int | None = None,
                       slice_id: str = "0", seed: int = SEED, as_of=AS_OF, target: str | None = None,
                       stop_after: int | None = 2) -> DataFrame:
    """Grow a dataset in appended batches (by default about five); the first run
    stops after ``stop_after`` of them and a second run resumes. Returns the
    completed folder."""
    spec, vocab = generation_inputs(spark, tables_dir, STAGED)
    n = staged_row_count(spark, tables_dir) if n_rows is None else n_rows
    batch_size = batch_size or max(1, min(100_000, math.ceil(n / 5)))
    target = target or scratch_path(spark, "batches")
    if stop_after is not None:
        generate_in_batches(spark, spec, vocab, target, n, batch_size, slice_id, seed, as_of, max_batches=stop_after)
    generate_in_batches(spark, spec, vocab, target, n, batch_size, slice_id, seed, as_of)
    if sinks.existing_schema(spark, target) is None:
        # No batch was due (zero rows asked for): the folder was never made.
        return spark.createDataFrame([], spec_schema(spec))
    return sinks.read_with_schema(spark, target, spec_schema(spec))


# --- shaped like a table -------------------------------------------------------------------------

def generate_like(spark: SparkSession, source: DataFrame, vocab: Vocabulary, n_rows: int, slice_id: str = "0",
                  seed: int = SEED, as_of=AS_OF) -> DataFrame:
    """Rows with the source's column names, order and types, filled by the
    generator rules; the source's values are not read."""
    spec = spec_from_schema(source.schema)
    rows = generate_rows(spark, spec, vocab, slice_id, n_rows, seed, as_of)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in source.schema.fields])


def gen_like_table(spark: SparkSession, tables_dir: str, source: str = STAGED, n_rows: int | None = None,
                   slice_id: str = "0", seed: int = SEED, as_of=AS_OF) -> DataFrame:
    """Generate rows shaped like an existing table."""
    src = read_table(spark, tables_dir, source)
    vocab = Vocabulary.from_table(read_table(spark, tables_dir, "vocab_words"))
    n = src.count() if n_rows is None else n_rows
    return generate_like(spark, src, vocab, n, slice_id, seed, as_of)


# --- single columns ----------------------------------------------------------------------------

def _column_job(spark, tables_dir, spec_name, position, n_rows, build) -> DataFrame:
    col = spec_column(read_table(spark, tables_dir, "column_specs"), spec_name, position)
    n = staged_row_count(spark, tables_dir) if n_rows is None else n_rows
    base = base_rows(spark, n, "0")
    return base.select(F.col(ROW).alias("row"), build(col, F.col(SLICE), F.col(ROW)).alias("value"))


def gen_int_column(spark: SparkSession, tables_dir: str, spec_name: str = STAGED, position: int = 6,
                   n_rows: int | None = None, lo: int | None = None, hi: int | None = None, seed: int = SEED) -> DataFrame:
    """Uniform integers ``lo..hi`` for a BIGINT or ``int_1_100`` spec column."""
    def build(col: ColumnSpec, s, r):
        if col.data_type != "BIGINT" and col.generator != "int_1_100":
            raise ValueError(f"column {col.name!r} is not an integer column")
        dlo, dhi = (1, 100) if col.generator == "int_1_100" else (100, 1000)
        return G.gen_int(seed, col.name, s, r, dlo if lo is None else lo, dhi if hi is None else hi)
    return _column_job(spark, tables_dir, spec_name, position, n_rows, build)


def gen_boolean_column(spark: SparkSession, tables_dir: str, spec_name: str = STAGED, position: int = 4,
                       n_rows: int | None = None, seed: int = SEED) -> DataFrame:
    """Fair-coin booleans for a BOOLEAN spec column."""
    def build(col, s, r):
        if col.data_type != "BOOLEAN":
            raise ValueError(f"column {col.name!r} is not declared BOOLEAN")
        return G.gen_boolean(seed, col.name, s, r)
    return _column_job(spark, tables_dir, spec_name, position, n_rows, build)


def gen_date_column(spark: SparkSession, tables_dir: str, spec_name: str = STAGED, position: int = 8,
                    n_rows: int | None = None, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Dates in the ten years up to ``as_of`` for a DATE spec column."""
    def build(col, s, r):
        if col.data_type != "DATE":
            raise ValueError(f"column {col.name!r} is not declared DATE")
        return G.gen_date(seed, col.name, s, r, as_of)
    return _column_job(spark, tables_dir, spec_name, position, n_rows, build)


def gen_timestamp_column(spark: SparkSession, tables_dir: str, spec_name: str = "dispatch_cases", position: int = 1,
                         n_rows: int | None = None, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Zoneless whole-second timestamps in the ten years up to ``as_of`` for a DATETIME column."""
    def build(col, s, r):
        if col.data_type != "DATETIME":
            raise ValueError(f"column {col.name!r} is not declared DATETIME")
        return G.gen_timestamp(seed, col.name, s, r, as_of)
    return _column_job(spark, tables_dir, spec_name, position, n_rows, build)


def gen_day_column(spark: SparkSession, tables_dir: str, spec_name: str = STAGED, position: int = 8,
                   n_rows: int | None = None, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """UTC midnights from 2013-01-01 to ``as_of`` for a caller-chosen column."""
    return _column_job(spark, tables_dir, spec_name, position, n_rows,
                       lambda col, s, r: G.gen_day(seed, col.name, s, r, as_of))


def gen_person_name_column(spark: SparkSession, tables_dir: str, spec_name: str = STAGED, position: int = 2,
                           n_rows: int | None = None, seed: int = SEED) -> DataFrame:
    """Invented full names for a text column named like a name or family."""
    def build(col, s, r):
        if "name" not in col.name and "family" not in col.name:
            raise ValueError(f"column {col.name!r} is not a name column")
        return G.gen_person_name(seed, col.name, s, r)
    return _column_job(spark, tables_dir, spec_name, position, n_rows, build)


def gen_ordinal_key_column(spark: SparkSession, tables_dir: str, spec_name: str = STAGED, position: int = 3,
                           n_rows: int | None = None, batch_size: int = 100_000) -> DataFrame:
    """Each row's position within its batch, as text, for a slice-key column."""
    def build(col, s, r):
        if "sob" not in col.name:
            raise ValueError(f"column {col.name!r} is not a slice key")
        return G.gen_ordinal_key(r, batch_size)
    return _column_job(spark, tables_dir, spec_name, position, n_rows, build)


def gen_words_column(spark: SparkSession, tables_dir: str, n_rows: int | None = None, k: int = 1,
                     seed: int = SEED, column: str = "words") -> DataFrame:
    """``k`` dictionary words per row, each preceded by a space."""
    vocab = Vocabulary.from_table(read_table(spark, tables_dir, "vocab_words"))
    n = staged_row_count(spark, tables_dir) if n_rows is None else n_rows
    rows = add_words(base_rows(spark, n, "0"), vocab, seed, column, k, out="value")
    return rows.select(F.col(ROW).alias("row"), "value")


def gen_hashed_id_column(spark: SparkSession, tables_dir: str, n_rows: int | None = None, seed: int = SEED,
                         column: str = "hashed_id") -> DataFrame:
    """Ids hashed from one random dictionary word (a space, then the word)."""
    vocab = Vocabulary.from_table(read_table(spark, tables_dir, "vocab_words"))
    n = staged_row_count(spark, tables_dir) if n_rows is None else n_rows
    rows = vocab.lookup(base_rows(spark, n, "0"), G.word_draw(seed, column, F.col(SLICE), F.col(ROW), vocab.size),
                        "hashed", "value")
    return rows.select(F.col(ROW).alias("row"), "value")


# --- literal rows --------------------------------------------------------------------------------

def rows_with_spec(spark: SparkSession, rows: list, spec: list[ColumnSpec]) -> DataFrame:
    """Literal rows under a spec's schema; a null in a not-null column or a
    value of the wrong type raises before anything is returned."""
    return rows_with_schema(spark, rows, spec_schema(spec))


def append_constant_rows(spark: SparkSession, spec: list[ColumnSpec], target: str, runs: int = 1) -> DataFrame:
    """Append two rows with every value the text '0', ``runs`` times; the
    folder's schema must match."""
    for _ in range(runs):
        df = spark.createDataFrame([tuple("0" for _ in spec)] * 2, spec_schema(spec))
        sinks.append_parquet(df, target)
    return sinks.read_with_schema(spark, target, spec_schema(spec))


# --- slice plans -------------------------------------------------------------------------------

def scan_slice_plan(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse every slice plan line; lines that do not parse are written to a quarantine folder."""
    good, bad = parse_slice_plan(read_table(spark, tables_dir, "slice_plans"))
    bad.write.mode("append").parquet(quarantine or scratch_path(spark, "plan-quarantine"))
    return good


SCAN_SLICE_PLAN_SQL = r"""
WITH p AS (
  SELECT plan_id, line_no, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM slice_plans
), t AS (
  SELECT plan_id, line_no, trim(f[2], ' ') AS a, trim(f[3], ' ') AS b FROM p WHERE len(f) >= 3
)
SELECT plan_id, line_no::INTEGER AS line_no, TRY_CAST(a AS BIGINT) AS slice_id, TRY_CAST(b AS BIGINT) AS row_count
FROM t
WHERE regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
  AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) >= 0
"""


# --- fitted to a table's values ------------------------------------------------------------------

def generate_fitted(spark: SparkSession, source: DataFrame, n_rows: int, seed: int = SEED,
                    slice_id: str = "0") -> DataFrame:
    """New rows whose columns each follow the source column's value
    frequencies (nulls and hot keys included), drawn independently per column."""
    from ..operators.fit import draw_column, fit_table

    fitted = fit_table(source)
    rows = base_rows(spark, n_rows, slice_id)
    for column in fitted.columns:
        rows = draw_column(rows, fitted, column, seed, F.col(SLICE), F.col(ROW))
    return rows.select(*[F.col(f"`{c}`") for c in source.columns])


def fit_and_generate_like(spark: SparkSession, tables_dir: str, source: str = STAGED, n_rows: int | None = None,
                          seed: int = SEED) -> DataFrame:
    """Learn the staged table's column distributions and generate as many new rows."""
    src = read_table(spark, tables_dir, source)
    n = src.count() if n_rows is None else n_rows
    return generate_fitted(spark, src, n, seed)


def slice_plan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slice plan: lines, lines that parse, slices with rows, total rows and
    the largest slice's rows and share, to see which plans need big-slice splitting."""
    from ..sources.slice_plan import classify_plan_lines

    lines = classify_plan_lines(read_table(spark, tables_dir, "slice_plans"))
    per_line = lines.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("good_lines")
    )
    per_slice = (
        lines.where(F.col("reason").isNull())
        .groupBy("plan_id", "slice_id").agg(F.sum("row_count").alias("n"))
        .where(F.col("n") > 0)
        .groupBy("plan_id").agg(
            F.count(F.lit(1)).alias("slices"), F.sum("n").cast("long").alias("total_rows"),
            F.max("n").cast("long").alias("largest_slice_rows"),
        )
    )
    return per_line.join(per_slice, "plan_id", "left").select(
        "plan_id", "lines", "good_lines",
        F.coalesce("slices", F.lit(0)).cast("long").alias("slices"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        "largest_slice_rows",
        (F.col("largest_slice_rows") / F.col("total_rows")).cast("double").alias("largest_share"),
    )


ALL_PLANS_SQL = f"""
SELECT plan_id, slice_id::VARCHAR AS sob, sum(row_count)::BIGINT AS row_count
FROM ({SCAN_SLICE_PLAN_SQL}) GROUP BY ALL HAVING sum(row_count) > 0
"""


SLICE_PLAN_SUMMARY_SQL = f"""
WITH good AS ({SCAN_SLICE_PLAN_SQL}),
s AS (SELECT plan_id, slice_id, sum(row_count) AS n FROM good GROUP BY 1, 2 HAVING sum(row_count) > 0),
p AS (SELECT plan_id, count(*) AS slices, sum(n) AS total_rows, max(n) AS largest FROM s GROUP BY 1),
l AS (SELECT plan_id, count(*) AS lines FROM slice_plans GROUP BY 1),
g AS (SELECT plan_id, count(*) AS good_lines FROM good GROUP BY 1)
SELECT l.plan_id, l.lines::BIGINT AS lines, coalesce(g.good_lines, 0)::BIGINT AS good_lines,
       coalesce(p.slices, 0)::BIGINT AS slices, coalesce(p.total_rows, 0)::BIGINT AS total_rows,
       p.largest::BIGINT AS largest_slice_rows, (p.largest / p.total_rows)::DOUBLE AS largest_share
FROM l LEFT JOIN g USING (plan_id) LEFT JOIN p USING (plan_id)
"""
