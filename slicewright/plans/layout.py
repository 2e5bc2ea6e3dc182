"""File layout jobs: compaction into few files, row-capped files, layout
profiles and in-place compaction of hour folders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sinks
from ..operators.indexing import with_dense_index
from ..session import checkpoint_root, read_table, scratch_path


def write_coalesced(spark: SparkSession, df: DataFrame, target: str, n_files: int) -> DataFrame:
    """Write into at most ``n_files`` files; report files written and rows read back."""
    sinks.write_compacted(df, target, n_files)
    files = sinks.file_row_counts(spark, target)
    return files.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("long").alias("rows"))


def write_row_capped(spark: SparkSession, df: DataFrame, target: str, max_rows: int) -> DataFrame:
    """Write with at most ``max_rows`` rows per file; one report row per file."""
    sinks.write_capped(df, target, max_rows)
    return sinks.file_row_counts(spark, target).select("rows")


def layout_profile(spark: SparkSession, path: str, partition_col: str | None = None, fmt: str = "parquet") -> DataFrame:
    """How a written dataset's rows spread over its files, per partition folder
    (or for the whole dataset): files, rows, smallest, largest and mean file in
    rows, and bytes."""
    df = spark.read.format(fmt).load(path)
    keys = [partition_col] if partition_col else []
    per_file = df.groupBy(*keys, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("long").alias("rows"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.avg("rows").alias("mean_rows"),
        F.sum("bytes").cast("long").alias("bytes"),
    )


def compact_partitions(spark: SparkSession, root: str, rows_per_file: int, partition_col: str = "datehour",
                       schema: T.StructType | None = None, rows_per_task: int = 20_000_000) -> None:
    """Rewrite partition folders of a Parquet dataset in place into
    ``ceil(rows / rows_per_file)`` files and remove the replaced files.

    Folders that already have that many files are neither read nor written, so a
    regular run costs as much as what has landed since the last one. The rows and
    files of each folder come from the files' footers.

    A folder of at most ``rows_per_task`` rows is shuffled whole into one task,
    which cuts it into files of ``rows_per_file`` rows. A larger folder is
    numbered row by row with a distributed dense index, cut into buckets of
    ``rows_per_file`` rows and spread over many tasks by (folder, bucket); every
    bucket but the folder's last is full, so the file count stays exact. One
    write with dynamic partition overwrite replaces each folder's files; the old
    files stay readable until the job commits.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    checkpoint_root(spark)
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(root)
    cols = df.columns
    # One row per folder that has too many or too few files.
    unfinished = _rows_and_files(df, partition_col).where(F.col("files") != F.ceil(F.col("rows") / rows_per_file)).collect()
    if not unfinished:
        return
    total = sum(r["rows"] for r in unfinished)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / rows_per_task))
    small = [r[partition_col] for r in unfinished if r["rows"] <= rows_per_task]
    large = [r[partition_col] for r in unfinished if r["rows"] > rows_per_task]
    out = df.where(_is_among(partition_col, small)).repartition(parts, partition_col)
    if large:
        numbered = with_dense_index(
            df.where(_is_among(partition_col, large)).withColumn("_sw_tie", F.monotonically_increasing_id()),
            [partition_col, "_sw_tie"], name="_sw_g"
        )
        starts = numbered.groupBy(F.col(partition_col).alias("_sw_of")).agg(F.min("_sw_g").alias("_sw_start"))
        bucket = F.floor((F.col("_sw_g") - F.col("_sw_start")) / F.lit(rows_per_file)).cast("long")
        out = out.unionByName(
            numbered.join(F.broadcast(starts), F.col(partition_col).eqNullSafe(F.col("_sw_of")))
            .withColumn("_sw_bucket", bucket)
            .repartition(parts, partition_col, "_sw_bucket")
            .select(*cols)
        )
    sinks.overwrite_partitions(out, root, [partition_col], max_rows=rows_per_file)


def _is_among(column: str, values: list):
    """Whether ``column`` has one of ``values``, null included; as literals, they prune folders."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else F.coalesce(found, F.lit(False))


def hour_file_report(spark: SparkSession, root: str, partition_col: str = "datehour",
                     schema: T.StructType | None = None) -> DataFrame:
    """Rows and data files per partition folder."""
    reader = spark.read.schema(schema) if schema else spark.read
    return _rows_and_files(reader.parquet(root), partition_col)


def _rows_and_files(df: DataFrame, partition_col: str) -> DataFrame:
    return df.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("files")
    )


def compact_hour_folders(spark: SparkSession, root: str, rows_per_file: int, partition_col: str = "datehour",
                         schema: T.StructType | None = None, rows_per_task: int = 20_000_000) -> DataFrame:
    """Compact each hour folder in place and report rows and files per hour."""
    compact_partitions(spark, root, rows_per_file, partition_col, schema, rows_per_task)
    return hour_file_report(spark, root, partition_col, schema)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "webclick_events")


def files_for(df: DataFrame, bytes_per_file: int) -> int:
    """How many files of about ``bytes_per_file`` hold what the files under ``df`` hold; at least 1."""
    files = df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    total = files.groupBy("file").agg(F.max("bytes").alias("bytes")).agg(F.sum("bytes")).first()[0]
    return max(1, math.ceil((total or 0) / bytes_per_file))


def write_events_coalesced(spark: SparkSession, tables_dir: str, n_files: int | None = None, target: str | None = None,
                           bytes_per_file: int = 256 * 1024 * 1024) -> DataFrame:
    """Click events compacted into at most ``n_files`` files, by default as many as
    it takes for files of about ``bytes_per_file``."""
    events = _events(spark, tables_dir)
    return write_coalesced(spark, events, target or scratch_path(spark, "coalesced"), n_files or files_for(events, bytes_per_file))


def write_events_row_capped(spark: SparkSession, tables_dir: str, max_rows: int = 1000,
                            target: str | None = None) -> DataFrame:
    """Click events written with at most ``max_rows`` rows per file."""
    return write_row_capped(spark, _events(spark, tables_dir), target or scratch_path(spark, "capped"), max_rows)


def profile_event_layout(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write click events in hour folders, as they land, and profile the files per hour."""
    target = target or scratch_path(spark, "layout")
    sinks.by_partition(_events(spark, tables_dir), "datehour").write.mode("errorifexists").partitionBy("datehour").parquet(target)
    return layout_profile(spark, target, "datehour")
