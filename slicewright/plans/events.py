"""Click ingestion jobs: validate and deduplicate hourly files into a clean
table, and merge hourly rollups into the property-day fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import clicks as C
from ..operators import sinks
from ..session import read_table, scratch_path
from ..sources.lookups import look_up, write_for_lookups
from .clicks import CLEAN_EVENTS_SQL
from .convert import orc_schema, read_orc

# Layout of the property-day fact table.
ROLLUP_SCHEMA = T.StructType([
    T.StructField("property_id", T.StringType()),
    T.StructField("utc_date", T.DateType()),
    T.StructField("property_family", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("page_views", T.LongType()),
    T.StructField("logged_in_events", T.LongType()),
    T.StructField("users", T.LongType()),
    T.StructField("sessions", T.LongType()),
])


def ingest_events(events: DataFrame, target: str, quarantine: str) -> None:
    """Quarantine invalid rows with a reason, keep the earliest copy of each
    valid event, and write the clean table partitioned by hour. Both outputs
    replace only the hour folders they write, so a rerun does not double them."""
    good, bad = C.split_valid(events)
    sinks.overwrite_partitions(sinks.by_partition(bad, "datehour"), quarantine, ["datehour"])
    clean = C.first_copies(good, [c for c in C.EVENT_COLUMNS if c in good.columns])
    sinks.overwrite_partitions(sinks.by_partition(clean.select(*events.columns), "datehour"), target, ["datehour"])


def ingest_hourly_orc(spark: SparkSession, source: str, target: str, quarantine: str | None = None) -> DataFrame:
    """Ingest ORC click files in ``datehour=`` folders and read the clean table back."""
    schema = orc_schema(spark, source, order=C.EVENT_COLUMNS)
    events = read_orc(spark, source, schema)
    ingest_events(events, target, quarantine or f"{target}-quarantine")
    return sinks.read_with_schema(spark, target, schema)


def export_flat_clicks(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Turn nested ORC click files into two tables that a warehouse can load: flat
    clicks in ``target`` and their tags in ``<target>-tags``, without partition
    folders. The clicks are validated and freed of repeats first. Returns the flat
    table as read back."""
    clean = ingest_hourly_orc(spark, source, f"{target}-clean")
    flat = C.flat_clicks(clean)
    flat.write.mode("errorifexists").parquet(target)
    C.click_tags(clean).write.mode("errorifexists").parquet(f"{target}-tags")
    return sinks.read_with_schema(spark, target, flat.schema)


FLAT_CLICKS_SQL = f"""
SELECT event_id, datehour, event_ts, received_ts, property_id, user_id, session_id, is_logged_in, mobile_device_locale,
       core_action, page_views, page_url, device.os AS device_os, device.os_version AS device_os_version,
       device.model AS device_model, device.app_version AS device_app_version, len(tags)::INTEGER AS tag_count
FROM ({CLEAN_EVENTS_SQL})
"""


def reconcile_ingest(events: DataFrame, clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per arrival hour: rows received, quarantined, kept, and left out as repeats.

    A valid row counts as a repeat only if its event is in the clean table, so an
    event that was lost leaves its hour's numbers unequal.
    """
    valid = C.split_valid(events.select("event_id", "datehour", "property_id", "event_ts"))[0]
    stored = valid.join(clean.select("event_id"), "event_id", "left_semi")
    parts = {"received": events, "quarantined": quarantined, "kept": clean, "stored": stored}
    counts = [df.groupBy("datehour").agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.lit(part))
              for part, df in parts.items()]
    hours = reduce(DataFrame.unionByName, counts).groupBy("datehour").agg(
        *[F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0)).alias(part) for part in parts])
    return hours.select("datehour", "received", "quarantined", "kept", (F.col("stored") - F.col("kept")).alias("repeats"))


def ingest_reconcile_hourly(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest all clicks and account for every row that arrived, from the written data."""
    events = read_table(spark, tables_dir, "webclick_events")
    target = target or scratch_path(spark, "reconciled")
    ingest_events(events, target, f"{target}-quarantine")
    return reconcile_ingest(events, sinks.read_with_schema(spark, target, events.schema),
                            sinks.read_with_schema(spark, f"{target}-quarantine", events.schema))


INGEST_RECONCILE_SQL = """
WITH e AS (
  SELECT *, coalesce(regexp_full_match(property_id, '[0-9a-fA-F]{14}'), false) AND event_ts IS NOT NULL AS valid
  FROM webclick_events
), r AS (
  SELECT datehour, valid, row_number() OVER (PARTITION BY event_id, valid ORDER BY received_ts) AS copy FROM e
)
SELECT datehour, count(*)::BIGINT AS received, count(*) FILTER (WHERE NOT valid)::BIGINT AS quarantined,
       count(*) FILTER (WHERE valid AND copy = 1)::BIGINT AS kept,
       count(*) FILTER (WHERE valid AND copy > 1)::BIGINT AS repeats
FROM r GROUP BY datehour
"""


def _hours_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    if sinks.existing_schema(spark, ledger) is None:
        return None
    return spark.read.parquet(ledger)


def upsert_hours(spark: SparkSession, events: DataFrame, properties: DataFrame, table: str, hours: list[str],
                 ledger: str | None = None) -> None:
    """Merge the rollup of some arrival hours into the property-day table.

    Every property-day touched by the hours' clean events is recomputed from
    all clean events received so far (the hours in the ledger plus these) and
    replaces the table's rows for those days, by dynamic partition overwrite on
    ``utc_date``. Reprocessing an hour changes nothing; hours may come in any
    order. An event's valid copies share its ``event_ts``, so only events of the
    touched days are read and deduplicated; the day range is also stated as an
    ``event_ts`` filter, which Parquet statistics can use to skip row groups,
    and the hours as literal sets, which prune the folders of an
    hour-partitioned source.
    """
    ledger = ledger or f"{table}/_hours"
    events = events.select("datehour", *C.ROLLUP_INPUT)
    current = spark.createDataFrame([(h,) for h in hours], "datehour string")
    seen = _hours_ledger(spark, ledger)
    # Hour lists are small (one entry per hour); as literal sets they let an
    # hour-partitioned source skip every other folder.
    received_hours = set(hours)
    if seen is not None:
        received_hours |= {r[0] for r in seen.select("datehour").distinct().collect()}
    arrived = events.where(F.col("datehour").isin(list(hours)))
    touched = C.split_valid(arrived)[0].select(F.to_date("event_ts").alias("_d")).distinct()
    span = touched.agg(F.min("_d").alias("lo"), F.max("_d").alias("hi")).first()
    if span["lo"] is not None:
        lo = F.lit(span["lo"]).cast("timestamp_ntz")
        hi = F.date_add(F.lit(span["hi"]), 1).cast("timestamp_ntz")
        received = (
            events.where((F.col("event_ts") >= lo) & (F.col("event_ts") < hi))
            .where(F.col("datehour").isin(sorted(received_hours)))
            .withColumn("_d", F.to_date("event_ts"))
            .join(F.broadcast(touched), "_d", "left_semi")
            .drop("_d")
        )
        rollup = C.property_daily_rollup(C.clean_events(received), properties)
        sinks.overwrite_partitions(rollup, table, ["utc_date"])
    current.write.mode("append").parquet(ledger)


def read_rollup_table(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_with_schema(spark, table, ROLLUP_SCHEMA)


def property_daily_upsert(spark: SparkSession, tables_dir: str, table: str | None = None,
                          hours_per_run: int = 120) -> DataFrame:
    """Process the arrival hours in runs of ``hours_per_run`` (latest first),
    then the first run again, merging each into the property-day table."""
    events = read_table(spark, tables_dir, "webclick_events")
    properties = read_table(spark, tables_dir, "properties")
    table = table or scratch_path(spark, "property-daily")
    hours = [r[0] for r in events.select("datehour").distinct().orderBy(F.col("datehour").desc()).collect()]
    runs = [hours[i:i + hours_per_run] for i in range(0, len(hours), hours_per_run)]
    for run in runs + runs[:1]:
        upsert_hours(spark, events, properties, table, run)
    return read_rollup_table(spark, table)


def ingest_new_hours(spark: SparkSession, source: str, schema: T.StructType, target: str, hours: list[str],
                     fmt: str = "parquet", horizon_hours: int | None = None) -> None:
    """Ingest only the given hour folders of a landing area into the clean table.

    Only the named hour folders are listed and read; their rows are validated, reduced to the earliest
    copy of each event, and stripped of events the clean table already holds
    within the look-back window, so each run costs about one batch of hours
    however long the table grows. The run's output replaces its own folders
    (keyed by its first hour), so running the same hours again changes nothing.
    Hours must be ingested in arrival order.
    """
    from ..sources.hourly import read_hour_list
    from ..streaming.events import DEDUPE_HORIZON_HOURS, process_batch

    if not hours:
        return
    ordered = sorted(hours)
    batch = read_hour_list(spark, source, schema, ordered, fmt)
    process_batch(batch, int(ordered[0]), target, f"{target}-quarantine",
                  DEDUPE_HORIZON_HOURS if horizon_hours is None else horizon_hours)


def purge_users(spark: SparkSession, root: str, schema: T.StructType, users: list[int]) -> DataFrame:
    """Delete all clicks of the given accounts from ``datehour=`` folders of Parquet files.

    Only hours with such clicks are rewritten, by one job whose output replaces
    their files when it commits; an hour that loses all its rows keeps no data file.
    Reports each hour's ``rows_kept``, counted from the folders afterwards, and
    ``rows_removed``. After a stop, run it again: what is left is removed then.
    """
    clicks = spark.read.schema(schema).parquet(root)
    listed = F.coalesce(F.col("user_id").isin([int(u) for u in users if u is not None]), F.lit(False))
    hours = clicks.groupBy("datehour").agg(F.count(F.lit(1)).alias("rows"), F.count_if(listed).alias("rows_removed"))
    path = scratch_path(spark, "purged-hours")
    hours.write.parquet(path)
    hours = spark.read.schema(hours.schema).parquet(path)
    # One row per hour that holds listed accounts.
    touched = hours.where(F.col("rows_removed") > 0).select("datehour", (F.col("rows") == F.col("rows_removed")).alias("emptied")).collect()
    rewritten, emptied = ([r.datehour for r in touched if r.emptied == e] for e in (False, True))
    if rewritten:
        kept = clicks.where(F.col("datehour").isin(rewritten) & ~listed)
        sinks.overwrite_partitions(sinks.by_partition(kept, "datehour"), root, ["datehour"])
    sinks.empty_partitions(spark, root, "datehour", emptied)
    left = spark.read.schema(schema).parquet(root).groupBy("datehour").agg(F.count(F.lit(1)).alias("rows_kept"))
    return hours.join(left, "datehour", "left").select("datehour", F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"), "rows_removed")


def busiest_user(clicks: DataFrame) -> list[int]:
    """The account with the most rows, the lowest id on a tie; empty if no row has one."""
    counts = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
    return [r.user_id for r in counts.orderBy(F.desc("count"), "user_id").limit(1).collect()]


PURGE_BUSIEST_SQL = """
WITH u AS (SELECT user_id FROM webclick_events WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT datehour, (count(*) - count(u.user_id))::BIGINT AS rows_kept, count(u.user_id)::BIGINT AS rows_removed
FROM webclick_events e LEFT JOIN u ON e.user_id = u.user_id GROUP BY datehour
"""


def clicks_lookup(spark: SparkSession, tables_dir: str, events: list[int] | None = None, users: list[int] | None = None) -> DataFrame:
    """Write all clicks for lookups by event and by account, and fetch those of the
    given ones. By default these are the first and the last event and the account
    with the fewest clicks."""
    clicks = read_table(spark, tables_dir, "webclick_events")
    if events is None:
        events = list(clicks.agg(F.min("event_id"), F.max("event_id")).first())
    if users is None:
        counts = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
        users = [r.user_id for r in counts.orderBy("count", "user_id").limit(1).collect()]
    path = scratch_path(spark, "clicks-for-lookups")
    write_for_lookups(clicks, path, ["event_id", "user_id"])
    return look_up(spark, path, {"event_id": events, "user_id": users})


CLICKS_LOOKUP_SQL = """
SELECT * FROM webclick_events
WHERE event_id IN (SELECT min(event_id) FROM webclick_events UNION ALL SELECT max(event_id) FROM webclick_events)
   OR coalesce(user_id = (SELECT user_id FROM webclick_events WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*), user_id LIMIT 1), false)
"""
