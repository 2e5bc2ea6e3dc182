"""Accounts of clicks, visits and staged ids, against SQL over the same tables."""

import pytest

from oracle import assert_same, spark_rows
from slicewright.plans import clicks, events, staged
from slicewright.session import read_table
from slicewright.sources.specs import load_spec, spec_from_values

CASES = [
    (clicks.property_flow, clicks.PROPERTY_FLOW_SQL),
    (clicks.user_retention_daily, clicks.USER_RETENTION_SQL),
    (clicks.session_funnel_daily, clicks.SESSION_FUNNEL_SQL),
    (clicks.clicks_masked_release, clicks.MASKED_RELEASE_SQL),
    (events.clicks_lookup, events.CLICKS_LOOKUP_SQL),
    (events.ingest_reconcile_hourly, events.INGEST_RECONCILE_SQL),
    (staged.staged_id_repair, staged.STAGED_ID_REPAIR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_flat_clicks_and_tags(spark, data_root):
    tables = f"{data_root}/odd"
    clean = clicks.clean_events(spark, tables)
    assert_same(events.C.flat_clicks(clean), tables, events.FLAT_CLICKS_SQL)
    tags = f"SELECT event_id, unnest(range(len(tags)))::INTEGER AS pos, unnest(tags) AS tag FROM ({clicks.CLEAN_EVENTS_SQL})"
    assert_same(events.C.click_tags(clean), tables, tags)


def test_flat_export_writes_both_tables(spark, data_root, workdir):
    rows = read_table(spark, f"{data_root}/sf0.001", "webclick_events").where("datehour < '20260602'")
    rows.repartition("datehour").write.partitionBy("datehour").orc(f"{workdir}/orc")
    flat = events.export_flat_clicks(spark, f"{workdir}/orc", f"{workdir}/flat")
    clean = events.C.clean_events(rows)
    assert spark_rows(flat) == spark_rows(events.C.flat_clicks(clean))
    assert spark_rows(spark.read.parquet(f"{workdir}/flat-tags")) == spark_rows(events.C.click_tags(clean))


def test_lost_event_leaves_hours_unequal(spark, data_root):
    all_events = read_table(spark, f"{data_root}/sf0.001", "webclick_events")
    valid, bad = events.C.split_valid(all_events)
    clean = events.C.clean_events(all_events)
    lost = clean.agg({"event_id": "min"}).first()[0]
    rows = events.reconcile_ingest(all_events, clean.where(clean.event_id != lost), bad).collect()
    missing = sum(r.received - r.quarantined - r.kept - r.repeats for r in rows)
    assert missing == valid.where(valid.event_id == lost).count() > 0


@pytest.mark.parametrize("table", ["property_views", "properties"])
def test_table_satisfies_its_own_spec(spark, data_root, table):
    rows = read_table(spark, f"{data_root}/sf0.001", table)
    spec = load_spec(spec_from_values(rows, table), table)
    assert [c.name for c in spec] == rows.columns
    assert sum(r.violations for r in staged.audit_constraints(rows, spec).collect()) == 0


def test_spec_from_values(spark):
    rows = spark.createDataFrame([(1, "a", None, "é ", 5), (1, "b", None, "", 6), (2, "c", None, None, None)],
                                 "n long, k string, empty string, s string, u long")
    got = [tuple(r)[2:9] for r in spec_from_values(rows, "t").orderBy("position").collect()]
    assert got == [
        ("n", "BIGINT", None, None, True, False, False),
        ("k", "CHARACTER VARYING", 1, None, True, True, True),
        ("empty", "CHARACTER VARYING", 1, None, False, False, True),
        ("s", "CHARACTER VARYING", 2, None, False, False, True),
        ("u", "BIGINT", None, None, False, False, True),
    ]
    assert spec_from_values(rows.limit(0), "t").count() == 5
