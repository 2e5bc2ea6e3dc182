"""Written intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back.

    Later passes read the same rows, and losing an executor costs no more than
    the tasks that were running on it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a unique number in a further column, and that column's name, so that
    decisions about rows find them again whatever ids the rows have.

    Rows that come straight from Parquet files are numbered by their places in
    these files, others are written once.
    """
    row, file = free_name(df, "row_number"), free_name(df, "file_path")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    except AnalysisException:
        return written(df.withColumn(row, F.monotonically_increasing_id()), "rows"), row
    # One row per file.
    files = written(placed.groupBy(file).agg(F.count(F.lit(1)).alias("rows")), "files")
    before = F.coalesce(F.sum("rows").over(Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select(file, before.alias("rows_before"))
    return placed.join(F.broadcast(files), file).select(*(F.col(f"`{c}`") for c in df.columns), (F.col(f"`{row}`") + F.col("rows_before")).alias(row)), row
