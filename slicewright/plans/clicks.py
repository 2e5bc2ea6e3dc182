"""Click-warehouse jobs over ``webclick_events`` and ``properties``.

Each job reads the tables from a folder and returns a DataFrame. Where the
result can be stated in SQL, a constant beside the job holds that statement
(DuckDB dialect over views named like the tables); the tests run both and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import micros_between
from ..operators import clicks as C
from ..session import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "webclick_events")


def _properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "properties")


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All event rows, repeats included."""
    return C.count_rows(_events(spark, tables_dir))


COUNT_EVENTS_SQL = "SELECT count(*)::BIGINT AS n FROM webclick_events"


def events_per_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows per property id as stored."""
    return C.group_count(_events(spark, tables_dir))


EVENTS_PER_PROPERTY_SQL = "SELECT property_id, count(*)::BIGINT AS n FROM webclick_events GROUP BY property_id"


def page_views_per_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of page views per property id as stored."""
    return C.sum_by_key(_events(spark, tables_dir))


PAGE_VIEWS_PER_PROPERTY_SQL = (
    "SELECT property_id, sum(page_views)::BIGINT AS page_views FROM webclick_events GROUP BY property_id"
)


def logged_in_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed-in event rows and their share of all rows."""
    return C.predicate_share(_events(spark, tables_dir), F.col("is_logged_in"))


LOGGED_IN_SHARE_SQL = """
SELECT matched, total, CASE WHEN total > 0 THEN matched / total END::DOUBLE AS share
FROM (SELECT count(*) FILTER (WHERE is_logged_in)::BIGINT AS matched, count(*)::BIGINT AS total FROM webclick_events)
"""


def top_actions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent actions exactly as stored."""
    return C.top_groups(_events(spark, tables_dir), "core_action", k)


TOP_ACTIONS_SQL = """
SELECT core_action, count(*)::BIGINT AS count FROM webclick_events GROUP BY core_action
ORDER BY count DESC, core_action ASC NULLS FIRST LIMIT 10
"""


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event id, property and action, renamed by position."""
    return _events(spark, tables_dir).select("event_id", "property_id", "core_action").toDF("id", "property", "action")


PROJECT_RENAME_SQL = "SELECT event_id AS id, property_id AS property, core_action AS action FROM webclick_events"


def tags_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per tag, each list's tags counted once."""
    return C.tag_counts(_events(spark, tables_dir))


TAG_COUNTS_SQL = """
SELECT tag, count(*)::BIGINT AS events
FROM (SELECT unnest(list_distinct(tags)) AS tag FROM webclick_events)
GROUP BY tag
"""


def device_os_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and sessions per device OS and version."""
    return C.device_os_breakdown(_events(spark, tables_dir))


DEVICE_OS_SQL = """
SELECT device.os AS os, device.os_version AS os_version, count(*)::BIGINT AS events,
       count(DISTINCT session_id)::BIGINT AS sessions
FROM webclick_events GROUP BY 1, 2
"""


def locale_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per cleaned device locale."""
    return C.locale_counts(_events(spark, tables_dir))


LOCALE_COUNTS_SQL = r"""
WITH t AS (
  SELECT replace(regexp_replace(mobile_device_locale, '^\s+|\s+$', '', 'g'), '_', '-') AS t FROM webclick_events
), p AS (
  SELECT t, string_split(t, '-') AS parts FROM t
), c AS (
  SELECT CASE WHEN t IS NULL OR t = '' THEN NULL ELSE
    array_to_string(list_transform(parts, lambda x, i: CASE WHEN i = 1 THEN lower(x)
      WHEN i = 2 AND length(x) = 2 THEN upper(x) ELSE x END), '-')
  END AS locale FROM p
)
SELECT locale, count(*)::BIGINT AS events FROM c GROUP BY locale
"""


def late_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: rows, rows an hour or more late, rows without event time, largest delay."""
    return C.late_arrivals_by_hour(_events(spark, tables_dir))


LATE_ARRIVALS_SQL = """
SELECT datehour, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) >= 3600000000)::BIGINT AS late_rows,
  count(*) FILTER (WHERE event_ts IS NULL)::BIGINT AS unknown_rows,
  max(floor((epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM webclick_events GROUP BY datehour
"""


def events_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the earliest received copy, with the number of copies."""
    return C.events_dedupe(_events(spark, tables_dir))


EVENTS_DEDUPE_SQL = """
SELECT event_id, received_ts, datehour, event_ts, property_id, user_id, core_action, page_views, copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn,
         count(*) OVER (PARTITION BY event_id)::BIGINT AS copies
  FROM webclick_events
) WHERE rn = 1
"""


def events_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, users and page views per property family."""
    return C.events_family_join(_events(spark, tables_dir), _properties(spark, tables_dir))


EVENTS_FAMILY_SQL = """
SELECT p.property_family, count(*)::BIGINT AS events, count(DISTINCT e.user_id)::BIGINT AS users,
       sum(e.page_views)::BIGINT AS page_views
FROM webclick_events e LEFT JOIN properties p ON lower(e.property_id) = p.property_id
GROUP BY p.property_family
"""


def distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct signed-in users per property and day."""
    return C.distinct_users_approx(_events(spark, tables_dir))


EXACT_USERS_SQL = """
SELECT property_id, event_ts::DATE AS utc_date, count(DISTINCT user_id)::BIGINT AS users
FROM webclick_events
WHERE property_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2
"""


def page_views_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and approximate median and 95th percentile of page views per property."""
    return C.page_views_quantiles(_events(spark, tables_dir))


def sessionize_clicks(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of signed-in users over deduplicated clicks."""
    dedup = C.events_dedupe(_events(spark, tables_dir))
    clicks = dedup.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return C.sessionize(clicks, gap_minutes)


SESSIONIZE_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM webclick_events
  ) WHERE rn = 1 AND user_id IS NOT NULL AND event_ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                   OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_s
  FROM d
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM g
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS clicks,
       count(DISTINCT property_id)::BIGINT AS properties
FROM s GROUP BY user_id, sn
"""


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events, one per event id."""
    return C.clean_events(_events(spark, tables_dir))


CLEAN_EVENTS_SQL = """
SELECT event_id, datehour, event_ts, received_ts, lower(property_id) AS property_id, user_id, session_id,
       is_logged_in, mobile_device_locale, core_action, page_views, page_url, device, tags
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM webclick_events
  WHERE property_id IS NOT NULL AND regexp_full_match(property_id, '[0-9a-fA-F]{14}') AND event_ts IS NOT NULL
) WHERE rn = 1
"""


def property_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events rolled up per property and day."""
    events = _events(spark, tables_dir).select(*C.ROLLUP_INPUT)
    return C.property_daily_rollup(C.clean_events(events), _properties(spark, tables_dir))


PROPERTY_DAILY_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT c.property_id, c.event_ts::DATE AS utc_date, p.property_family, count(*)::BIGINT AS events,
       sum(CASE WHEN page_views > 0 THEN page_views ELSE 0 END)::BIGINT AS page_views,
       count(*) FILTER (WHERE is_logged_in)::BIGINT AS logged_in_events,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT session_id)::BIGINT AS sessions
FROM clean c LEFT JOIN properties p ON c.property_id = p.property_id
GROUP BY c.property_id, c.event_ts::DATE, p.property_family
"""


def top_properties_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The busiest properties per day by page views."""
    return C.top_per_day(property_daily_rollup(spark, tables_dir), k)


TOP_PROPERTIES_DAILY_SQL = f"""
WITH r AS ({PROPERTY_DAILY_ROLLUP_SQL})
SELECT utc_date, rank::INTEGER AS rank, property_id, page_views FROM (
  SELECT utc_date, property_id, page_views,
         row_number() OVER (PARTITION BY utc_date ORDER BY page_views DESC, property_id ASC) AS rank
  FROM r
) WHERE rank <= 5
"""


def preview_properties(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` properties by id, all columns unchanged (a top-k, not a full sort)."""
    return C.preview(_properties(spark, tables_dir), ["property_id"], n)


PREVIEW_PROPERTIES_SQL = "SELECT * FROM properties ORDER BY property_id LIMIT 20"


def copy_arrival_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For events that arrived more than once: how many whole hours passed
    between the first and the last copy, with the number of events per gap.
    This sizes the look-back a streaming dedupe needs."""
    ev = _events(spark, tables_dir)
    per_event = ev.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_ts").alias("first"), F.max("received_ts").alias("last")
    ).where(F.col("copies") > 1)
    gap = F.floor(micros_between(F.col("first"), F.col("last")) / F.lit(3_600_000_000)).cast("long")
    return per_event.groupBy(gap.alias("gap_hours")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("copies").cast("long").alias("copies")
    )


COPY_ARRIVAL_SPREAD_SQL = """
SELECT floor((epoch_us(l) - epoch_us(f)) / 3600000000)::BIGINT AS gap_hours, count(*)::BIGINT AS events,
       sum(c)::BIGINT AS copies
FROM (SELECT event_id, count(*) AS c, min(received_ts) AS f, max(received_ts) AS l FROM webclick_events
      GROUP BY event_id HAVING count(*) > 1)
GROUP BY 1
"""


def property_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each property sends its visitors next, within a session."""
    return C.property_flow(_events(spark, tables_dir))


PROPERTY_FLOW_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM webclick_events
), m AS (
  SELECT session_id, lower(property_id) AS from_property,
         lead(lower(property_id)) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS to_property
  FROM d WHERE rn = 1 AND event_ts IS NOT NULL AND property_id IS NOT NULL
)
SELECT from_property, to_property, count(*)::BIGINT AS moves, count(DISTINCT session_id)::BIGINT AS sessions
FROM m WHERE to_property IS NOT NULL GROUP BY 1, 2
"""


def user_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of the users first seen on a day come back on each later day."""
    return C.user_retention(_events(spark, tables_dir))


USER_RETENTION_SQL = """
WITH e AS (
  SELECT user_id, event_ts::DATE AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM webclick_events
  ) WHERE rn = 1 AND user_id IS NOT NULL AND event_ts IS NOT NULL
), c AS (
  SELECT user_id, min(day) AS cohort_date FROM e GROUP BY 1
), n AS (
  SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY 1
)
SELECT cohort_date, date_diff('day', cohort_date, day)::INTEGER AS days_since, n.cohort_users::BIGINT AS cohort_users,
       count(DISTINCT user_id)::BIGINT AS users, (count(DISTINCT user_id) / n.cohort_users)::DOUBLE AS share
FROM e JOIN c USING (user_id) JOIN n USING (cohort_date) GROUP BY cohort_date, day, n.cohort_users
"""


def session_funnel_daily(spark: SparkSession, tables_dir: str, actions: tuple[str, ...] = ("view", "click", "purchase")) -> DataFrame:
    """How many of each day's sessions get from viewing to clicking to buying."""
    return C.session_funnel(_events(spark, tables_dir), list(actions))


SESSION_FUNNEL_SQL = r"""
WITH c AS (
  SELECT session_id, event_ts, event_id, lower(regexp_replace(core_action, '^\s+|\s+$', '', 'g')) AS action FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM webclick_events
  ) WHERE rn = 1 AND event_ts IS NOT NULL
), d AS (SELECT session_id, min(event_ts)::DATE AS utc_date FROM c GROUP BY 1
), s1 AS (
  SELECT * FROM c WHERE action = 'view' QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) = 1
), s2 AS (
  SELECT c.* FROM c JOIN s1 p USING (session_id) WHERE c.action = 'click' AND (c.event_ts, c.event_id) > (p.event_ts, p.event_id)
  QUALIFY row_number() OVER (PARTITION BY c.session_id ORDER BY c.event_ts, c.event_id) = 1
), s3 AS (
  SELECT c.* FROM c JOIN s2 p USING (session_id) WHERE c.action = 'purchase' AND (c.event_ts, c.event_id) > (p.event_ts, p.event_id)
  QUALIFY row_number() OVER (PARTITION BY c.session_id ORDER BY c.event_ts, c.event_id) = 1
), n AS (
  SELECT utc_date, count(s1.session_id) AS n1, count(s2.session_id) AS n2, count(s3.session_id) AS n3
  FROM d JOIN s1 USING (session_id) LEFT JOIN s2 USING (session_id) LEFT JOIN s3 USING (session_id) GROUP BY 1
)
SELECT utc_date, 1 AS step, 'view' AS action, n1 AS sessions, 1.0::DOUBLE AS share FROM n
UNION ALL SELECT utc_date, 2, 'click', n2, n2 / n1 FROM n
UNION ALL SELECT utc_date, 3, 'purchase', n3, n3 / n1 FROM n
"""


def clicks_masked_release(spark: SparkSession, tables_dir: str, salt: str = "release", k: int = 5) -> DataFrame:
    """Real clicks as testers may see them: hashed ids and no rare devices."""
    return C.masked_clicks(_events(spark, tables_dir), salt, k)


MASKED_RELEASE_SQL = r"""
WITH e AS (
  SELECT *, replace(regexp_replace(mobile_device_locale, '^\s+|\s+$', '', 'g'), '_', '-') AS t FROM webclick_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
), m AS (
  SELECT user_id, substr(sha256('release' || user_id), 51, 14) AS user_key, substr(sha256('release' || session_id), 51, 14) AS session_key,
         date_trunc('hour', event_ts) AS event_hour, lower(property_id) AS property_id,
         CASE WHEN t != '' THEN array_to_string(list_transform(string_split(t, '-'), lambda x, i: CASE WHEN i = 1 THEN lower(x)
           WHEN i = 2 AND length(x) = 2 THEN upper(x) ELSE x END), '-') END AS locale,
         device.os AS device_os, device.model AS device_model, core_action, page_views FROM e
), g AS (SELECT locale, device_os, device_model FROM m GROUP BY ALL HAVING count(DISTINCT user_id) >= 5)
SELECT m.* EXCLUDE (user_id) FROM m SEMI JOIN g ON m.locale IS NOT DISTINCT FROM g.locale
  AND m.device_os IS NOT DISTINCT FROM g.device_os AND m.device_model IS NOT DISTINCT FROM g.device_model
"""
