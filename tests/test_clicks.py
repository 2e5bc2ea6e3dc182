import pytest
from pyspark.sql import functions as F

from oracle import assert_same, sql_rows
from slicewright.plans import clicks as Q

CASES = [
    (Q.count_events, Q.COUNT_EVENTS_SQL),
    (Q.events_per_property, Q.EVENTS_PER_PROPERTY_SQL),
    (Q.page_views_per_property, Q.PAGE_VIEWS_PER_PROPERTY_SQL),
    (Q.logged_in_share, Q.LOGGED_IN_SHARE_SQL),
    (Q.top_actions, Q.TOP_ACTIONS_SQL),
    (Q.project_rename, Q.PROJECT_RENAME_SQL),
    (Q.tags_per_event, Q.TAG_COUNTS_SQL),
    (Q.device_os_breakdown, Q.DEVICE_OS_SQL),
    (Q.locale_normalized_counts, Q.LOCALE_COUNTS_SQL),
    (Q.late_arrivals_by_hour, Q.LATE_ARRIVALS_SQL),
    (Q.events_dedupe, Q.EVENTS_DEDUPE_SQL),
    (Q.events_per_family, Q.EVENTS_FAMILY_SQL),
    (Q.sessionize_clicks, Q.SESSIONIZE_SQL),
    (Q.clean_events, Q.CLEAN_EVENTS_SQL),
    (Q.property_daily_rollup, Q.PROPERTY_DAILY_ROLLUP_SQL),
    (Q.top_properties_daily, Q.TOP_PROPERTIES_DAILY_SQL),
    (Q.preview_properties, Q.PREVIEW_PROPERTIES_SQL),
    (Q.copy_arrival_spread, Q.COPY_ARRIVAL_SPREAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_distinct_users_within_error(spark, tables):
    got = {(r.property_id, r.utc_date): r.approx_users for r in Q.distinct_users_approx(spark, tables).collect()}
    exact = {(k[0], k[1]): k[2] for k in sql_rows(tables, Q.EXACT_USERS_SQL)}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_ranks_within_one_percent(spark, tables):
    from oracle import duck
    res = {r.property_id: r for r in Q.page_views_quantiles(spark, tables).collect()}
    con = duck(tables)
    rows = con.execute(
        "SELECT property_id, list(page_views ORDER BY page_views) FROM webclick_events "
        "WHERE property_id IS NOT NULL AND page_views IS NOT NULL GROUP BY 1").fetchall()
    assert len(rows) == len(res)
    for pid, values in rows:
        r = res[pid]
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_locale_examples(spark):
    from slicewright.operators.clicks import normalize_locale
    df = spark.createDataFrame([("en-us",), ("EN_us",), (" en-US ",), ("",), (None,), ("zh_hant_TW",), ("de",)], "l string")
    got = [r[0] for r in df.select(normalize_locale(F.col("l"))).collect()]
    assert got == ["en-US", "en-US", "en-US", None, None, "zh-hant-TW", "de"]


def test_broadcast_only_under_measured_size(spark):
    from slicewright.operators.clicks import join_dimension, small_enough_to_broadcast
    dim = spark.range(0, 50).selectExpr("id", "repeat('x', 100) AS pad")
    assert small_enough_to_broadcast(dim)
    assert not small_enough_to_broadcast(dim, max_rows=10)
    assert not small_enough_to_broadcast(dim, max_bytes=1000)
    facts = spark.range(0, 1000).selectExpr("id % 60 AS k")
    joined = join_dimension(facts, dim, facts.k == dim.id)
    assert joined.count() == 1000


def test_delays_ignore_session_time_zone(spark):
    import datetime as dt
    from slicewright.functions.timestamps import micros_between
    rows = [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30, 0, 250)),
            (dt.datetime(2026, 6, 30, 23, 59, 59, 999999), dt.datetime(2026, 7, 1, 0, 0, 1)),
            (dt.datetime(2026, 7, 1, 12, 0), dt.datetime(2026, 7, 1, 11, 0))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(micros_between(F.col("a"), F.col("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [7_200_000_250, 1_000_001, -3_600_000_000]


def test_family_join_without_broadcast(spark, tables, monkeypatch):
    from slicewright.operators import clicks as ops
    monkeypatch.setattr(ops, "BROADCAST_MAX_ROWS", 10)
    assert not ops.small_enough_to_broadcast(spark.read.parquet(f"{tables}/properties.parquet"))
    df = Q.events_per_family(spark, tables)
    assert_same(df, tables, Q.EVENTS_FAMILY_SQL)
