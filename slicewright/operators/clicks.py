"""Operators over click events: counts, cleaning, deduplication, sessions and rollups.

All are DataFrame expressions. Aggregations run with partial (map-side)
aggregation, so a property or user that holds a large share of the events is
reduced inside each task before the shuffle. Joins with the properties
dimension are broadcast only while the dimension's measured size is under a
bound, and otherwise left to a sort-merge join with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.generators import hash_id
from ..functions.timestamps import micros_between
from ..session import scratch_path

# Dimension tables up to this many rows and bytes are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Ids of repeated events up to this many are sent to every task; a long and a flag each.
BROADCAST_MAX_IDS = 5_000_000

EVENT_COLUMNS = [
    "event_id", "datehour", "event_ts", "received_ts", "property_id", "user_id", "session_id",
    "is_logged_in", "mobile_device_locale", "core_action", "page_views", "page_url", "device", "tags",
]

# What a property-day rollup needs of an event, finding its earliest copy included.
ROLLUP_INPUT = ["event_id", "event_ts", "received_ts", "property_id", "user_id", "session_id", "is_logged_in", "page_views"]

# A valid property id: 14 hexadecimal digits, either case.
PROPERTY_ID_PATTERN = r"\A[0-9a-fA-F]{14}\z"


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def group_count(df: DataFrame, key: str = "property_id", out: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str = "property_id", value: str = "page_views") -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).cast("long").alias(value))


def predicate_share(df: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting ``condition`` (null counts as not met), all rows, and the share."""
    matched = F.count_if(F.coalesce(condition, F.lit(False)))
    total = F.count(F.lit(1))
    return df.agg(matched.alias("matched"), total.alias("total")).select(
        "matched", "total",
        F.when(F.col("total") > 0, F.col("matched") / F.col("total")).cast("double").alias("share"),
    )


def top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``key``; ties by key ascending, null first."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(key).asc_nulls_first())
        .limit(k)
    )


def tag_counts(df: DataFrame) -> DataFrame:
    """Events per tag; each row's list counts each distinct tag once."""
    return (
        df.select(F.explode(F.array_distinct("tags")).alias("tag"))
        .groupBy("tag").agg(F.count(F.lit(1)).alias("events"))
    )


def device_os_breakdown(df: DataFrame) -> DataFrame:
    return df.groupBy(
        F.col("device.os").alias("os"), F.col("device.os_version").alias("os_version")
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"))


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_locale(c: Column) -> Column:
    """``en_us``, ``EN-us`` and `` en-US `` become ``en-US``; empty becomes null.

    White space is trimmed, ``_`` becomes ``-``, the language part is lower-cased
    and a two-letter region part upper-cased; further parts stay as they are.
    """
    t = F.regexp_replace(_trim_ws(c), "_", "-")
    parts = F.split(t, "-", -1)
    fixed = F.transform(
        parts,
        lambda x, i: F.when(i == 0, F.lower(x)).when((i == 1) & (F.length(x) == 2), F.upper(x)).otherwise(x),
    )
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.array_join(fixed, "-"))


def locale_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(normalize_locale(F.col("mobile_device_locale")).alias("locale")).agg(
        F.count(F.lit(1)).alias("events")
    )


def delay_micros(df_start: str = "event_ts", df_end: str = "received_ts") -> Column:
    return micros_between(F.col(df_start), F.col(df_end))


def late_arrivals_by_hour(df: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    d = delay_micros()
    floor_seconds = (d - F.pmod(d, F.lit(1_000_000))) / F.lit(1_000_000)
    return df.groupBy("datehour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d >= F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
        F.count_if(F.col("event_ts").isNull()).alias("unknown_rows"),
        F.max(floor_seconds.cast("long")).alias("max_delay_seconds"),
    )


def earliest_per_event(df: DataFrame, columns: list[str], with_copies: bool = False) -> DataFrame:
    """One row per ``event_id``: the row with the earliest ``received_ts``.

    ``min_by`` aggregates partially inside each task, so replays and copies are
    collapsed before the shuffle.
    """
    rest = [c for c in columns if c != "event_id"]
    aggs = [F.min_by(F.struct(*[F.col(c) for c in rest]), F.col("received_ts")).alias("_row")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = df.groupBy("event_id").agg(*aggs)
    cols = [F.col("event_id")] + [F.col(f"_row.{c}").alias(c) for c in rest]
    if with_copies:
        cols.append(F.col("copies"))
    return out.select(*cols)


def first_copies(df: DataFrame, columns: list[str], written: DataFrame | None = None) -> DataFrame:
    """``columns`` of the earliest copy of each event, without events whose id is in ``written``.

    Most events arrive once. Their ids alone are shuffled to find the others, and
    only the rows of those are brought together; the rest stay where they are. With
    too many repeated events to name to every task, all rows are brought together.
    """
    spark = df.sparkSession
    ids = df.select("event_id", F.lit(1).alias("_copies"), F.lit(False).alias("_written"))
    if written is not None:
        ids = ids.unionByName(written.select("event_id", F.lit(0).alias("_copies"), F.lit(True).alias("_written")))
    ids = ids.groupBy("event_id").agg(F.sum("_copies").alias("_copies"), F.bool_or("_written").alias("_written"))
    path = scratch_path(spark, "repeated-events")
    several = (F.col("_copies") > 1) | ((F.col("_copies") > 0) & F.col("_written"))
    ids.where(several).select("event_id", "_written").write.parquet(path)
    repeated = spark.read.schema(df.select("event_id", F.lit(True).alias("_written")).schema).parquet(path)
    if repeated.count() > BROADCAST_MAX_IDS:
        first = earliest_per_event(df, columns).select(*columns)
        return first if written is None else first.join(written, "event_id", "left_anti").select(*columns)
    marked = df.select(*columns).join(F.broadcast(repeated), "event_id", "left")
    once = marked.where(F.col("event_id").isNotNull() & F.col("_written").isNull())
    # Rows without an id match no id, and count as copies of one event.
    again = marked.where(F.col("event_id").isNull() | ~F.col("_written"))
    return once.select(*columns).unionByName(earliest_per_event(again, columns).select(*columns))


def events_dedupe(df: DataFrame) -> DataFrame:
    cols = ["event_id", "received_ts", "datehour", "event_ts", "property_id", "user_id", "core_action", "page_views"]
    return earliest_per_event(df, cols, with_copies=True)


def validation_reason(df: DataFrame) -> Column:
    """Why an event is rejected, or null when it is valid."""
    return (
        F.when(F.col("property_id").isNull(), F.lit("property_id is null"))
        .when(~F.col("property_id").rlike(PROPERTY_ID_PATTERN), F.lit("property_id is not 14 hex digits"))
        .when(F.col("event_ts").isNull(), F.lit("event_ts is null"))
    )


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with property_id lower-cased, rejected rows with a ``reason``)."""
    flagged = df.withColumn("_reason", validation_reason(df))
    good = flagged.where(F.col("_reason").isNull()).drop("_reason").withColumn(
        "property_id", F.lower("property_id")
    )
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def clean_events(df: DataFrame) -> DataFrame:
    """Valid events, one row per event id (the earliest received)."""
    good, _ = split_valid(df)
    return earliest_per_event(good, [c for c in EVENT_COLUMNS if c in good.columns]).select(
        *[c for c in EVENT_COLUMNS if c in good.columns]
    )


def small_enough_to_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """Measure a dimension before shipping it to every task: at most
    ``max_rows`` rows and about ``max_bytes`` of row text (the module bounds by
    default). Reading stops after ``max_rows + 1`` rows, so a large table is not
    scanned in full."""
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    max_bytes = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))), F.lit(0)).alias("b"),
    ).first()
    return probe["n"] <= max_rows and probe["b"] <= max_bytes


def join_dimension(facts: DataFrame, dim: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join facts to a dimension: broadcast when the dimension is proven small,
    else a shuffle join whose skewed partitions adaptive execution splits."""
    side = F.broadcast(dim) if small_enough_to_broadcast(dim) else dim
    return facts.join(side, on, how)


def events_family_join(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Events, users and page views per property family (null for unknown)."""
    ev = events.select(F.lower("property_id").alias("_pid"), "user_id", "page_views")
    dim = properties.select(F.col("property_id").alias("_dim_pid"), "property_family")
    joined = join_dimension(ev, dim, F.col("_pid") == F.col("_dim_pid"))
    return joined.groupBy("property_family").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("page_views").cast("long").alias("page_views"),
    )


def distinct_users_approx(df: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Sketched estimate of signed-in users per property and day. The sketch
    lists its members while they are few, so small groups are nearly exact."""
    return (
        df.where(F.col("property_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("property_id", F.to_date("event_ts").alias("utc_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets))).alias("approx_users"))
    )


def page_views_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile per property."""
    q = F.percentile_approx("page_views", [0.5, 0.95], accuracy)
    return (
        df.where(F.col("property_id").isNotNull() & F.col("page_views").isNotNull())
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("property_id", "n", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95"))
    )


def sessionize(clicks: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Split each user's clicks into sessions ending after ``gap_minutes`` idle.

    Clicks are first sessionized inside (user, time bucket) groups, so no task
    holds a whole busy user; the much smaller table of partial sessions is then
    stitched per user in time order, joining neighbours whose gap is within the
    limit. Equal timestamps always share a session.
    """
    gap = gap_minutes * 60 * 1_000_000
    c = clicks.select("user_id", "event_ts", "property_id", F.date_trunc(bucket, "event_ts").alias("_b"))
    w = Window.partitionBy("user_id", "_b").orderBy("event_ts")
    prev = F.lag("event_ts").over(w)
    starts = F.when(prev.isNull() | (micros_between(prev, F.col("event_ts")) > gap), 1).otherwise(0)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A partial session lists its properties: no more than there are.
    partial = c.withColumn("_new", starts).withColumn("_local", F.sum("_new").over(so_far)).groupBy("user_id", "_b", "_local").agg(
        F.min("event_ts").alias("_start"), F.max("event_ts").alias("_end"), F.count(F.lit(1)).alias("_clicks"),
        F.collect_set("property_id").alias("_properties"),
    )
    wu = Window.partitionBy("user_id").orderBy("_start")
    prev_end = F.lag("_end").over(wu)
    # The start of a session, carried on to the partial sessions that continue it.
    begins = F.when(prev_end.isNull() | (micros_between(prev_end, F.col("_start")) > gap), F.col("_start"))
    placed = partial.withColumn("_begins", begins).withColumn(
        "session_start", F.last("_begins", ignorenulls=True).over(wu.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    each = placed.select("user_id", "session_start", "_end", "_clicks", F.posexplode_outer("_properties").alias("_at", "_property"))
    return each.groupBy("user_id", "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_clicks"))).cast("long").alias("clicks"),
        F.count_distinct("_property").alias("properties"),
    )


def property_daily_rollup(clean: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per property and event day from clean (deduplicated, valid) events."""
    facts = clean.select(
        "property_id", F.to_date("event_ts").alias("utc_date"), "page_views", "is_logged_in", "user_id", "session_id"
    )
    daily = facts.groupBy("property_id", "utc_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("page_views") > 0, F.col("page_views")).otherwise(F.lit(0))).cast("long").alias("page_views"),
        F.count_if(F.coalesce(F.col("is_logged_in"), F.lit(False))).alias("logged_in_events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )
    dim = properties.select(F.col("property_id").alias("_dim_pid"), "property_family")
    return join_dimension(daily, dim, F.col("property_id") == F.col("_dim_pid")).select(
        "property_id", "utc_date", "property_family", "events", "page_views", "logged_in_events", "users", "sessions"
    )


def top_per_day(rollup: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` properties with most page views per day; ties by property id."""
    w = Window.partitionBy("utc_date").orderBy(F.col("page_views").desc_nulls_last(), F.col("property_id").asc())
    return (
        rollup.select("utc_date", "property_id", "page_views")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("utc_date", F.col("rank").cast("int"), "property_id", "page_views")
    )


def property_flow(df: DataFrame) -> DataFrame:
    """Moves from one property to the next inside a session, and the sessions that
    made them. A session's clicks are ordered by time, ties by event id."""
    events = earliest_per_event(df, ["event_id", "event_ts", "property_id", "session_id"])
    used = events.where(F.col("event_ts").isNotNull() & F.col("property_id").isNotNull())
    in_order = Window.partitionBy("session_id").orderBy("event_ts", "event_id")
    here = F.lower("property_id")
    moves = used.select("session_id", here.alias("from_property"), F.lead(here).over(in_order).alias("to_property"))
    return moves.where(F.col("to_property").isNotNull()).groupBy("from_property", "to_property").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("session_id").alias("sessions")
    )


def user_retention(df: DataFrame) -> DataFrame:
    """Per first day of users and days since: how many of them were active. Of an
    event's copies only the earliest counts, even where it lacks a user or time."""
    events = earliest_per_event(df, ["event_id", "event_ts", "user_id"])
    seen = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    days = seen.select("user_id", F.to_date("event_ts").alias("_day")).distinct()
    days = days.withColumn("cohort_date", F.min("_day").over(Window.partitionBy("user_id")))
    active = days.groupBy("cohort_date", F.date_diff("_day", "cohort_date").alias("days_since")).agg(
        F.count(F.lit(1)).alias("users")
    )
    # All users of a cohort are active on its first day, and on no other day are there more.
    everyone = F.max("users").over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_users", everyone).select(
        "cohort_date", "days_since", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("share")
    )


def flat_clicks(df: DataFrame) -> DataFrame:
    """Clicks without nested columns: the device's fields and the number of tags."""
    device = [F.col(f"device.{f}").alias(f"device_{f}") for f in ("os", "os_version", "model", "app_version")]
    plain = [c for c in EVENT_COLUMNS if c not in ("device", "tags")]
    return df.select(*plain, *device, F.array_size("tags").alias("tag_count"))


def click_tags(df: DataFrame) -> DataFrame:
    """One row per element of each click's tag list, with its place from 0."""
    return df.select("event_id", F.posexplode("tags").alias("pos", "tag"))


def session_funnel(df: DataFrame, actions: list[str]) -> DataFrame:
    """Per day, how many sessions get from each of ``actions`` to the next.

    A session reaches a step at its first click with that action after the click
    that reached the step before; other clicks may lie between. It counts on the
    day of its earliest click. Each step is a minimum per session over the clicks
    with its action, so a session of any length is only passed through.
    """
    events = earliest_per_event(df, ["event_id", "event_ts", "session_id", "core_action"]).where(F.col("event_ts").isNotNull())
    clicks = events.select("session_id", F.struct("event_ts", "event_id").alias("at"), F.lower(_trim_ws(F.col("core_action"))).alias("action"))
    wanted = [a.strip().lower() for a in actions]
    reached = clicks.groupBy("session_id").agg(
        F.to_date(F.min("at.event_ts")).alias("utc_date"), F.min(F.when(F.col("action") == wanted[0], F.col("at"))).alias("at_1"))
    reached = reached.where(F.col("at_1").isNotNull())
    for step, action in enumerate(wanted[1:], 2):
        before = reached.select("session_id", F.col(f"at_{step - 1}").alias("before"))
        hits = clicks.where(F.col("action") == action).join(before, "session_id").where(F.col("at") > F.col("before"))
        reached = reached.join(hits.groupBy("session_id").agg(F.min("at").alias(f"at_{step}")), "session_id", "left")
    daily = reached.groupBy("utc_date").agg(F.array(*(F.count(f"at_{i + 1}") for i in range(len(wanted)))).alias("counts"))
    steps = daily.select("utc_date", F.posexplode("counts").alias("pos", "sessions"), F.col("counts")[0].alias("first"))
    return steps.select("utc_date", (F.col("pos") + 1).alias("step"), F.array(*map(F.lit, actions))[F.col("pos")].alias("action"),
                        "sessions", (F.col("sessions") / F.col("first")).alias("share"))


def masked_clicks(df: DataFrame, salt: str, k: int) -> DataFrame:
    """Clicks without account and session ids, for people who may not see these.

    Ids are hashed with ``salt``, times cut to the hour. Clicks whose locale and
    device are shared by fewer than ``k`` accounts are left out, as they could give
    an account away. Where a click has copies, the earliest received one counts.
    """
    events = earliest_per_event(df, [c for c in EVENT_COLUMNS if c not in ("datehour", "page_url", "tags", "is_logged_in")])
    hour = F.timestamp_add("HOUR", F.hour("event_ts"), F.to_date("event_ts").cast("timestamp_ntz"))
    masked = events.select(
        "user_id", hash_id(F.concat(F.lit(salt), F.col("user_id").cast("string"))).alias("user_key"),
        hash_id(F.concat(F.lit(salt), "session_id")).alias("session_key"), hour.alias("event_hour"), F.lower("property_id").alias("property_id"),
        normalize_locale(F.col("mobile_device_locale")).alias("locale"), F.col("device.os").alias("device_os"),
        F.col("device.model").alias("device_model"), "core_action", "page_views")
    traits = ["locale", "device_os", "device_model"]
    common = masked.groupBy(*traits).agg(F.count_distinct("user_id").alias("users")).where(F.col("users") >= k)
    common = common.select(*(F.col(c).alias(f"common_{c}") for c in traits))
    same = [F.col(c).eqNullSafe(F.col(f"common_{c}")) for c in traits]
    return masked.join(common, same, "left_semi").drop("user_id")


def preview(df: DataFrame, order_cols: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order; the schema travels with the DataFrame."""
    return df.orderBy(*order_cols).limit(n)
