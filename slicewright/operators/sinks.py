"""Writers: save modes, row caps, file counts, clustering and schema guards.

Each writer states its format and save mode explicitly. Text formats are
written with lossless options (quotes doubled, white space kept, zoneless
timestamps at microsecond precision) and read back with the same options.
"""

from __future__ import annotations

import math
import re
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zoneless timestamp text with microseconds, used on both sides of text formats.
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options for CSV-like text that reads back unchanged.
CSV_LOSSLESS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": NTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


# A folder with more rows than this is written by several tasks, each with a file of its own.
ROWS_PER_FOLDER_FILE = 1_000_000

# Most tasks that Spark starts to list the folders below one folder; by default each folder gets its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class SchemaMismatch(ValueError):
    """Raised when an append would mix schemas in one folder."""


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed because the path is missing or empty, and not for another reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def by_partition(df: DataFrame, column: str) -> DataFrame:
    """Rows brought together by a partition column before a partitioned write,
    so that files follow rows and not tasks; a large partition keeps several tasks."""
    return df.hint("rebalance", column)


def by_folder(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows dealt to tasks by the folder that a partitioned write puts them in.

    With many small folders the files cost more than their rows, so every task gets
    about as many folders, and each folder one file. Only a folder of very many rows
    is shared by several tasks.
    """
    most = ROWS_PER_FOLDER_FILE
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / most))
    placed = df.withColumn("_folder", F.xxhash64(*columns))
    large = placed.groupBy("_folder").agg(F.ceil(F.count(F.lit(1)) / most).alias("_files")).where(F.col("_files") > 1)
    file = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("_files")), F.lit(0))
    shared = placed.join(F.broadcast(large), "_folder", "left").withColumn("_file", file)
    return shared.repartition(tasks, "_folder", "_file").select(*df.columns)


@contextmanager
def _folders_listed_together(spark: SparkSession):
    """While this lasts, a task lists many folders and not just one."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The schema of the data already at ``path``, or None when there is none."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if nothing_there(error):
            return None
        raise


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def compare_schemas(target: T.StructType, incoming: T.StructType) -> list[tuple]:
    """Position-by-position comparison: (position, target name, target type,
    incoming name, incoming type, match)."""
    t, i = _shape(target), _shape(incoming)
    rows = []
    for pos in range(1, max(len(t), len(i)) + 1):
        tn, tt = t[pos - 1] if pos <= len(t) else (None, None)
        inn, it = i[pos - 1] if pos <= len(i) else (None, None)
        rows.append((pos, tn, tt, inn, it, tn is not None and tn == inn and tt == it))
    return rows


def guard_append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Refuse to append ``df`` to ``path`` when the folder holds another schema."""
    current = existing_schema(df.sparkSession, path, fmt)
    if current is None:
        return
    incoming = df.schema
    if partition_by:
        # Partition columns come back last when the folder is read.
        keep = [f for f in incoming.fields if f.name not in partition_by]
        parts = [incoming[c] for c in partition_by]
        incoming = T.StructType(keep + parts)
        current = T.StructType(
            [f for f in current.fields if f.name not in partition_by]
            + [T.StructField(c, incoming[c].dataType) for c in partition_by if c in current.fieldNames()]
        )
    bad = [r for r in compare_schemas(current, incoming) if not r[5]]
    if bad:
        raise SchemaMismatch(f"schema of {path} differs from the data to append at positions {[r[0] for r in bad]}")


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, max_rows: int | None = None) -> None:
    """Add files to a Parquet folder, keeping earlier rows; the schema must match."""
    guard_append(df, path, "parquet", partition_by)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_rows:
        w = w.option("maxRecordsPerFile", int(max_rows))
    w.parquet(path)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, max_rows: int | None = None) -> None:
    """Replace the whole dataset at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_rows:
        w = w.option("maxRecordsPerFile", int(max_rows))
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                         max_rows: int | None = None) -> None:
    """Replace only the partition folders that ``df`` holds; others stay."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    if max_rows:
        w = w.option("maxRecordsPerFile", int(max_rows))
    w.format(fmt).save(path)


def empty_partitions(spark: SparkSession, path: str, column: str, values: list, fmt: str = "parquet") -> None:
    """Leave the partition folders of the given values without data files.

    An overwrite that is partitioned once more writes no file for no rows, while
    dynamic partition overwrite would leave a folder that gets no rows as it was.
    """
    nothing = spark.createDataFrame([], "value int, part int").write.mode("overwrite").partitionBy("part")
    nothing = nothing.option("partitionOverwriteMode", "static").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    for value in values:
        nothing.format(fmt).save(f"{path.rstrip('/')}/{column}={_folder_text(value)}")


def _folder_text(value) -> str:
    """A partition value as Spark spells it in a folder name."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def write_capped(df: DataFrame, path: str, max_rows: int, fmt: str = "parquet", mode: str = "errorifexists",
                 partition_by: list[str] | None = None) -> None:
    """Write with at most ``max_rows`` rows per file."""
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    w = df.write.mode(mode).option("maxRecordsPerFile", int(max_rows))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """JSON Lines; zoneless timestamps keep microseconds."""
    w = df.write.mode(mode).option("timestampNTZFormat", NTZ_FORMAT)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, mode: str = "append",
                    null_value: str | None = None) -> None:
    """CSV or TSV with minimal quoting: only values holding the separator, a
    quote or a line break are quoted, with quotes doubled; spaces are kept.
    With ``null_value`` (such as ``\\N``) nulls and empty strings stay distinct."""
    w = df.write.mode(mode).options(**CSV_LOSSLESS).option("sep", sep).option("header", str(header).lower())
    if null_value is not None:
        w = w.option("nullValue", null_value).option("emptyValue", '""')
    w.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = False,
                   null_value: str | None = None):
    """Read text written by ``write_delimited`` under a declared schema."""
    r = (
        spark.read.options(**CSV_LOSSLESS)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
    )
    if null_value is not None:
        r = r.option("nullValue", null_value).option("emptyValue", "")
    return r.csv(path)


def write_text(df: DataFrame, line, path: str, mode: str = "overwrite") -> None:
    """One line per row, from a string Column."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_compacted(df: DataFrame, path: str, n_files: int, fmt: str = "parquet", mode: str = "errorifexists",
                    keep_parallelism: bool = True) -> None:
    """Write at most ``n_files`` files. ``keep_parallelism`` shuffles into
    ``n_files`` partitions so upstream work keeps its task count; otherwise the
    partitions are merged without a shuffle."""
    if n_files < 1:
        raise ValueError("n_files must be positive")
    out = df.repartition(n_files) if keep_parallelism else df.coalesce(n_files)
    out.write.mode(mode).format(fmt).save(path)


def write_clustered(df: DataFrame, path: str, key: str, sort_col: str, folder_col: str | None = None,
                    partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write so each file holds one key value, its rows sorted by ``sort_col``.

    Rows are range-partitioned on (key, sort column, row hash), so a key too
    large for one task is split across several, and each task's files are
    written per key folder. The folder column is a copy of the key, so the key
    also stays inside the files.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = folder_col or f"{key}_part"
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    out = (
        df.withColumn(folder, F.col(key))
        .repartitionByRange(n, F.col(key), F.col(sort_col).asc_nulls_first(), tiebreak)
        .sortWithinPartitions(F.col(folder), F.col(sort_col).asc_nulls_first())
    )
    out.write.mode(mode).partitionBy(folder).parquet(path)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                     base_path: str | None = None) -> DataFrame:
    """Read files under a declared schema, partition columns included, then
    restore the declared column order (partition columns are read last)."""
    r = spark.read.format(fmt).schema(schema)
    if fmt == "json":
        r = r.option("timestampNTZFormat", NTZ_FORMAT)
    if base_path:
        r = r.option("basePath", base_path)
    with _folders_listed_together(spark):
        found = r.load(path)
    return found.select(*[F.col(f.name) for f in schema.fields])


def file_row_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rows per data file of a written dataset: ``file_path, file_size, rows``."""
    df = spark.read.format(fmt).load(path)
    return df.groupBy(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_size")).agg(F.count(F.lit(1)).alias("rows"))
