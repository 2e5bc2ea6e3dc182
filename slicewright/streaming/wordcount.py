"""Running word counts over text files arriving as a stream.

The stream keeps the counts in its state store and emits, per micro-batch, the
words whose totals changed. Each batch's updates go to their own folder,
replaced if the batch is replayed; the current count of a word is its update
from the latest batch, found with one ``max_by`` aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import sinks
from ..operators.text import word_count


def _write_updates(batch: DataFrame, batch_id: int, target: str) -> None:
    sinks.overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), target, ["batch_id"])


def start_word_count(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1,
                     available_now: bool = True, drop_empty: bool = False) -> StreamingQuery:
    lines = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(source)
    counts = word_count(lines, line_col="value", drop_empty=drop_empty)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _write_updates(df, bid, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: each word's count from the latest batch that updated it."""
    updates = spark.read.schema("keyword string, total long, batch_id long").parquet(target)
    return updates.groupBy("keyword").agg(F.max_by("total", "batch_id").alias("total"))
