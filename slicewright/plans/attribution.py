"""Credit purchases to the property where the account had been before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clicks as C
from ..session import read_table, scratch_path, unique_name
from ..sources import catalog


def is_action(action: str) -> Column:
    """Whether ``core_action`` is ``action``, ignoring case and white space at the ends."""
    return F.coalesce(F.lower(F.regexp_replace("core_action", r"^\s+|\s+$", "")) == action, F.lit(False))


def attribute(purchases: DataFrame, clicks: DataFrame, action: str = "purchase") -> DataFrame:
    """Each purchase with the latest earlier click of its account on another property.

    ``clicks`` holds all clicks, those of ``purchases`` included. Every click is given
    the account's last property before its time and the last one that differs from
    that; one of the two is the source, whatever property the purchase has. So each
    purchase meets a single row, however many clicks its account has.

    Clicks saved with distribution key ``user_id`` aren't shuffled for this. The join
    then shuffles purchases only, and not even those where Spark may join by part of
    the keys (``spark.sql.requireAllClusterKeysForCoPartition`` is false).
    """
    in_order = Window.partitionBy("user_id").orderBy("event_ts", "event_id")
    so_far, earlier = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    here = F.when(F.col("property_id").isNotNull(), F.struct("property_id", "event_ts"))
    marked = clicks.select("user_id", "event_ts", "event_id", is_action(action).alias("wanted"), here.alias("here"))
    marked = marked.withColumn("before", F.last("here", ignorenulls=True).over(earlier))
    moved = F.when(F.col("here.property_id") != F.col("before.property_id"), F.col("before"))
    state = F.struct(F.last("here", ignorenulls=True).over(so_far).alias("last"), F.last(moved, ignorenulls=True).over(so_far).alias("other"))
    marked = marked.withColumn("state", state).withColumn("state", F.lag("state").over(in_order))
    # Clicks of one moment all see what was there before that moment.
    same_time = Window.partitionBy("user_id", "event_ts").orderBy("event_id")
    marked = marked.withColumn("state", F.first("state").over(same_time)).where("wanted").select("user_id", "event_ts", "event_id", "state")
    source = F.when(F.col("property_id").isNull() | (F.col("property_id") != F.col("state.last.property_id")), F.col("state.last")).otherwise(F.col("state.other"))
    return purchases.join(marked, ["user_id", "event_ts", "event_id"]).withColumn("source", source).select(
        "event_id", "user_id", "event_ts", "property_id", F.col("source.property_id").alias("source_property"), F.col("source.event_ts").alias("source_ts"))


def purchase_attribution(spark: SparkSession, tables_dir: str, action: str = "purchase") -> DataFrame:
    """Save the accounts' clicks and purchases as tables by distribution key
    ``user_id`` and sort key ``event_ts``, and find each purchase's source in them."""
    events = C.earliest_per_event(read_table(spark, tables_dir, "webclick_events"), ["event_id", "event_ts", "user_id", "property_id", "core_action"])
    events = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).withColumn("property_id", F.lower("property_id"))
    clicks = catalog.save_distributed(events, unique_name("clicks"), "user_id", "event_ts", scratch_path(spark, "clicks"))
    purchases = catalog.save_distributed(clicks.where(is_action(action)).drop("core_action"), unique_name("purchases"), "user_id", "event_ts",
                                         scratch_path(spark, "purchases"))
    return attribute(purchases, clicks, action)


PURCHASE_ATTRIBUTION_SQL = r"""
WITH e AS (
  SELECT event_id, user_id, event_ts, lower(property_id) AS property_id, core_action FROM webclick_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
), c AS (SELECT * FROM e WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT p.event_id, p.user_id, p.event_ts, p.property_id, s.property_id AS source_property, s.event_ts AS source_ts
FROM c p LEFT JOIN c s ON s.user_id = p.user_id AND s.event_ts < p.event_ts AND s.property_id IS NOT NULL AND s.property_id IS DISTINCT FROM p.property_id
WHERE lower(regexp_replace(p.core_action, '^\s+|\s+$', '', 'g')) = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY s.event_ts DESC NULLS LAST, s.event_id DESC) = 1
"""
