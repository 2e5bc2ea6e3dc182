"""Property audiences from saved daily summaries.

Clicks are summarized once per property and day, with sketches of the accounts and
of the page views. Sketches can be merged, so newly arrived hours are added to what
is saved, and any range of days is answered without the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sinks
from ..session import read_table, scratch_path

USER_SKETCH_BITS = 13  # standard error about 1%
VIEW_SKETCH_SIZE = 1_000  # rank error well below 1%

# ``hours`` lists the arrival hours that a row already contains.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("property_id", T.StringType()),
    T.StructField("utc_date", T.DateType()),
    T.StructField("hours", T.ArrayType(T.StringType())),
    T.StructField("clicks", T.LongType()),
    T.StructField("users", T.BinaryType()),
    T.StructField("views", T.BinaryType()),
])


def summarize_clicks(clicks: DataFrame) -> DataFrame:
    """One summary per property, day and arrival hour. Clicks without a property,
    account or time are left out; ``views`` is null where no click has page views."""
    used = clicks.where(F.col("property_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    parts = used.groupBy(F.lower("property_id").alias("property_id"), F.to_date("event_ts").alias("utc_date"), "datehour").agg(
        F.count(F.lit(1)).alias("clicks"), F.hll_sketch_agg("user_id", F.lit(USER_SKETCH_BITS)).alias("users"),
        F.count("page_views").alias("n"), F.kll_sketch_agg_bigint("page_views", VIEW_SKETCH_SIZE).alias("views"))
    return parts.select("property_id", "utc_date", F.array("datehour").alias("hours"), "clicks", "users",
                        F.when(F.col("n") > 0, F.col("views")).alias("views"))


def add_hours(spark: SparkSession, clicks: DataFrame, saved: str, hours: list[str]) -> None:
    """Merge the clicks that arrived in ``hours`` into the summaries in folder ``saved``.

    Only the days that these clicks fall on are read and replaced. An hour that a
    summary already contains isn't added to it again, so hours can come in any order
    and a run that stopped halfway can be repeated.
    """
    new = summarize_clicks(clicks.where(F.col("datehour").isin(hours)))
    path = scratch_path(spark, "new-summaries")
    new.write.parquet(path)
    new = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    if sinks.existing_schema(spark, saved) is not None:
        # A few days in each run; as literals they leave other days' folders unread.
        days = [r.utc_date for r in new.select("utc_date").distinct().collect()]
        old = read_summaries(spark, saved).where(F.col("utc_date").isin(days))
        known = old.select("property_id", "utc_date", F.col("hours").alias("known"))
        added = new.join(known, ["property_id", "utc_date"], "left").where(
            F.col("known").isNull() | ~F.arrays_overlap("hours", "known")).drop("known")
        new = old.unionByName(added)
    merged = new.groupBy("property_id", "utc_date").agg(
        F.sort_array(F.flatten(F.collect_list("hours"))).alias("hours"), F.sum("clicks").alias("clicks"),
        F.hll_union_agg("users").alias("users"), F.count("views").alias("n"), F.kll_merge_agg_bigint("views", VIEW_SKETCH_SIZE).alias("views"))
    merged = merged.withColumn("views", F.when(F.col("n") > 0, F.col("views"))).drop("n")
    sinks.overwrite_partitions(sinks.by_partition(merged, "utc_date"), saved, ["utc_date"])


def read_summaries(spark: SparkSession, saved: str) -> DataFrame:
    return sinks.read_with_schema(spark, saved, SUMMARY_SCHEMA)


def trailing_audience(summaries: DataFrame) -> DataFrame:
    """Per property and day: clicks of the last 7 days, estimated accounts of the last
    1, 7 and 28, and about the 95th percentile of the page views of the last 7."""
    day = F.datediff("utc_date", F.lit("1970-01-01").cast("date"))
    by_day = Window.partitionBy("property_id").orderBy("day")

    def last(days: int):
        return by_day.rangeBetween(1 - days, 0)

    sums = summaries.withColumn("day", day).select(
        "property_id", "utc_date", F.sum("clicks").over(last(7)).alias("clicks_7d"), F.col("users").alias("u1"),
        F.hll_union_agg("users").over(last(7)).alias("u7"), F.hll_union_agg("users").over(last(28)).alias("u28"),
        F.count("views").over(last(7)).alias("n"), F.kll_merge_agg_bigint("views", VIEW_SKETCH_SIZE).over(last(7)).alias("views"))
    return sums.select(
        "property_id", "utc_date", "clicks_7d", *(F.hll_sketch_estimate(f"u{d}").alias(f"users_{d}d") for d in (1, 7, 28)),
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("views", F.lit(0.95))).alias("page_views_p95_7d"))


def audience_trailing_days(spark: SparkSession, tables_dir: str, hours_per_run: int = 168) -> DataFrame:
    """Summarize all clicks, ``hours_per_run`` arrival hours at a time, and report the
    audiences from what was saved."""
    clicks = read_table(spark, tables_dir, "webclick_events")
    hours = [r.datehour for r in clicks.select("datehour").distinct().orderBy("datehour").collect()]
    saved = scratch_path(spark, "audience-summaries")
    for i in range(0, max(len(hours), 1), hours_per_run):
        add_hours(spark, clicks, saved, hours[i:i + hours_per_run])
    return trailing_audience(read_summaries(spark, saved))
