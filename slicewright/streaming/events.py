"""Streaming ingestion of click events with cross-batch deduplication.

Each micro-batch is validated (bad rows go to a quarantine with a reason),
reduced to the earliest received copy of each event, and stripped of events
already written by earlier batches. That last check reads only the hour
folders inside a look-back horizon, found by partition pruning, so it stays
bounded however long the stream runs. Output folders are keyed by hour and
batch id and written with dynamic partition overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it; the stream's
checkpoint records which batches are done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import clicks as C
from ..operators import sinks

# Hours between the first and the last arrival of one event that are checked.
DEDUPE_HORIZON_HOURS = 96


def _horizon_hours(first_hour: str, last_hour: str, horizon_hours: int) -> list[str]:
    """Hour folder names from ``horizon_hours`` before ``first_hour`` to ``last_hour``."""
    fmt = "%Y%m%d%H"
    start = dt.datetime.strptime(first_hour, fmt) - dt.timedelta(hours=horizon_hours)
    end = dt.datetime.strptime(last_hour, fmt)
    hours = []
    while start <= end:
        hours.append(start.strftime(fmt))
        start += dt.timedelta(hours=1)
    return hours


def _prior_event_ids(spark: SparkSession, target: str, batch_id: int, first_hour: str, last_hour: str,
                     horizon_hours: int):
    """Event ids written by earlier batches into the hour folders of the
    look-back window. Only those folders are listed, so the cost does not grow
    with the age of the stream."""
    hours = _horizon_hours(first_hour, last_hour, horizon_hours)
    pattern = f"{target}/datehour={{{','.join(hours)}}}"
    try:
        written = spark.read.option("basePath", target).parquet(pattern)
    except AnalysisException as error:
        if sinks.nothing_there(error):
            return None
        raise
    return written.where(F.col("batch_id") < batch_id).select("event_id")


def process_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str,
                  horizon_hours: int = DEDUPE_HORIZON_HOURS) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        good, bad = C.split_valid(batch)
        sinks.overwrite_partitions(bad.withColumn("batch_id", F.lit(batch_id)), quarantine, ["batch_id"])
        span = good.agg(F.min("datehour").alias("lo"), F.max("datehour").alias("hi")).first()
        if span["lo"] is None:
            return
        prior = _prior_event_ids(spark, target, batch_id, span["lo"], span["hi"], horizon_hours)
        first = C.first_copies(good, [c for c in C.EVENT_COLUMNS if c in good.columns], written=prior)
        out = first.select(*C.EVENT_COLUMNS).withColumn("batch_id", F.lit(batch_id))
        sinks.overwrite_partitions(sinks.by_partition(out, "datehour"), target, ["datehour", "batch_id"])
    finally:
        batch.unpersist()


def start_event_ingest(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                       quarantine: str | None = None, files_per_batch: int = 1,
                       horizon_hours: int = DEDUPE_HORIZON_HOURS, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over Parquet files arriving in ``source``."""
    quarantine = quarantine or f"{target}-quarantine"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, bid: process_batch(df, bid, target, quarantine, horizon_hours)
        ).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The ingested table: one row per event, in the input's column order."""
    if sinks.existing_schema(spark, target) is None:
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return sinks.read_with_schema(spark, target, full).select(*[f.name for f in schema.fields])
