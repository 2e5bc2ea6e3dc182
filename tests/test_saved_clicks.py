"""Tables for lookups, and audiences from saved summaries."""

import datetime as dt

import pytest

from oracle import spark_rows, sql_list
from slicewright.plans import audience
from slicewright.session import read_table
from slicewright.sources.lookups import look_up, write_for_lookups


def files_read(df) -> int:
    """Files that the scan of ``df`` opens when its rows are fetched."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numFiles").get().value()


def test_lookups_open_few_files(spark, tables, workdir):
    clicks = read_table(spark, tables, "webclick_events")
    path = f"{workdir}/clicks"
    write_for_lookups(clicks, path, ["event_id", "user_id"], rows_per_file=200)
    every = len(spark.read.parquet(path).inputFiles())
    event, user = clicks.where("user_id is not null").select("event_id", "user_id").first()
    for wanted in ({"event_id": [event]}, {"user_id": [user]}):
        assert 0 < files_read(look_up(spark, path, wanted)) < every / 4
    found = look_up(spark, path, {"event_id": [event, event, -5], "user_id": [user, None]})
    assert found.schema == clicks.schema
    assert spark_rows(found) == spark_rows(clicks.where((clicks.event_id == event) | (clicks.user_id == user)))
    assert look_up(spark, path, {"event_id": [], "user_id": [None]}).count() == 0
    assert spark_rows(look_up(spark, path, {"user_id": [user]})) == spark_rows(clicks.where(clicks.user_id == user))


AUDIENCE_SQL = """
WITH e AS (SELECT lower(property_id) AS p, event_ts::DATE AS d, user_id, page_views FROM webclick_events
           WHERE property_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL),
k AS (SELECT DISTINCT p, d FROM e)
SELECT k.p, k.d, count(*) FILTER (WHERE e.d > k.d - 7), count(DISTINCT user_id) FILTER (WHERE e.d = k.d),
       count(DISTINCT user_id) FILTER (WHERE e.d > k.d - 7), count(DISTINCT user_id),
       list_sort(list(page_views) FILTER (WHERE e.d > k.d - 7 AND page_views IS NOT NULL))
FROM k JOIN e ON e.p = k.p AND e.d BETWEEN k.d - 27 AND k.d GROUP BY k.p, k.d
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_is_within_its_errors(spark, data_root, folder):
    got = {(r[0], r[1]): r[2:] for r in audience.audience_trailing_days(spark, f"{data_root}/{folder}").collect()}
    want = {(r[0], r[1]): r[2:] for r in sql_list(f"{data_root}/{folder}", AUDIENCE_SQL)}
    assert got.keys() == want.keys()
    close = 0
    for key, (clicks, *users, p95) in got.items():
        exact_clicks, *exact_users, views = want[key]
        assert clicks == exact_clicks
        off = [abs(a - b) for a, b in zip(users, exact_users)]
        assert all(o <= max(2, 0.15 * b) for o, b in zip(off, exact_users))
        close += all(o <= max(1, 0.05 * b) for o, b in zip(off, exact_users))
        if not views:
            assert p95 is None
            continue
        ranks = [i + 1 for i, v in enumerate(views) if v == p95]
        assert min(abs(r - 0.95 * len(views)) for r in ranks) <= max(1, 0.02 * len(views))
    assert close >= 0.95 * len(got)


def test_hours_count_once_in_any_order(spark, workdir):
    at = dt.datetime(2026, 6, 1, 5)
    rows = [("h1", "A", 1, at, 5), ("h2", "a", 2, at, None), ("h2", "a", 2, at + dt.timedelta(days=1), 7), ("h3", "a", 1, at, 9), ("h3", None, 1, at, 9)]
    clicks = spark.createDataFrame(rows, "datehour string, property_id string, user_id long, event_ts timestamp_ntz, page_views long")
    saved = f"{workdir}/saved"
    for hours in (["h3"], ["h1", "h2"], ["h2", "h3"], []):
        audience.add_hours(spark, clicks, saved, hours)
    got = sorted(tuple(r) for r in audience.trailing_audience(audience.read_summaries(spark, saved)).collect())
    assert got == [("a", dt.date(2026, 6, 1), 3, 2, 2, 2, 9), ("a", dt.date(2026, 6, 2), 4, 1, 2, 2, 9)]


def test_no_clicks_give_no_audience(spark, data_root, workdir):
    clicks = read_table(spark, f"{data_root}/odd", "webclick_events").limit(0)
    clicks.write.parquet(f"{workdir}/webclick_events.parquet")
    assert audience.audience_trailing_days(spark, workdir).count() == 0
