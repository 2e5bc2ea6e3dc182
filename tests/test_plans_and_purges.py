"""Generating all slice plans at once, emptying partitions and deleting accounts."""

import glob
import os

from pyspark.sql import functions as F

from oracle import assert_same
from slicewright.operators import clicks as C
from slicewright.plans import events, generation


def test_all_plans_equal_their_totals(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert_same(generation.slice_plan_generation_all(spark, tables), tables, generation.ALL_PLANS_SQL)


def test_plans_are_repeatable_and_large_slices_span_tasks(spark, data_root, workdir, monkeypatch):
    monkeypatch.setattr(generation, "ROWS_PER_SORTED_TASK", 100_000)
    spec, vocab = generation.generation_inputs(spark, f"{data_root}/sf0.001")
    plan = spark.createDataFrame([(1, 7, 1_200_000), (1, -2, 3), (2, 7, 5), (2, 8, 0)], "plan_id long, slice_id long, row_count long")
    generation.write_all_plans(spark, plan, spec, vocab, f"{workdir}/a")
    rows = generation.read_all_plans(spark, spec, f"{workdir}/a")
    assert rows.columns == [c.name for c in spec] + ["plan_id"] and dict(rows.dtypes)["sob"] == "string"
    assert {(r.plan_id, r.sob): r["count"] for r in rows.groupBy("plan_id", "sob").count().collect()} == {(1, "7"): 1_200_000, (1, "-2"): 3, (2, "7"): 5}
    assert len(glob.glob(f"{workdir}/a/plan_id=1/sob=7/*.parquet")) > 1
    small = plan.where("row_count < 10")
    generation.write_all_plans(spark, small.repartition(5), spec, vocab, f"{workdir}/b")
    again = generation.read_all_plans(spark, spec, f"{workdir}/b")
    assert again.exceptAll(rows).isEmpty() and again.count() == 8
    # Equal slice ids of two plans are filled independently.
    assert again.where("sob = '7'").drop("plan_id").intersect(rows.where("plan_id = 1 AND sob = '7'").limit(5).drop("plan_id")).isEmpty()


def test_rerun_with_no_rows_empties_only_the_chosen_slices(spark, data_root, workdir):
    spec, vocab = generation.generation_inputs(spark, f"{data_root}/sf0.001")
    plan = spark.createDataFrame([("1", 4), ("2", 5), ("a=b/c %", 6)], "slice_id string, row_count long")
    generation.write_slices(spark, plan, spec, vocab, f"{workdir}/s")
    generation.rerun_slices(spark, spec, vocab, f"{workdir}/s", plan.where("slice_id <> '2'"), 0)
    assert [(r.sob, r["count"]) for r in generation.read_slices(spark, spec, f"{workdir}/s").groupBy("sob").count().collect()] == [("2", 5)]
    assert len(glob.glob(f"{workdir}/s/**/*.parquet", recursive=True)) == len(glob.glob(f"{workdir}/s/sob=2/*.parquet"))


def test_purge_rewrites_only_hours_with_listed_accounts(spark, workdir):
    rows = [("2026060100", 1, "a"), ("2026060100", 2, "b"), ("2026060100", None, "c"), ("2026060100", None, "c"),
            ("2026060101", 1, "d"), ("2026060101", 1, "d"), ("2026060102", 3, "e"), ("2026060103", None, "f")]
    clicks = spark.createDataFrame(rows, "datehour string, user_id long, page string")
    clicks.repartition(2).write.partitionBy("datehour").parquet(f"{workdir}/h")

    def files():
        return {os.path.relpath(f, f"{workdir}/h"): os.stat(f).st_mtime_ns for f in glob.glob(f"{workdir}/h/*/*.parquet")}

    before = files()
    report = events.purge_users(spark, f"{workdir}/h", clicks.schema, [1, 1, 99]).collect()
    assert {tuple(r) for r in report} == {("2026060100", 3, 1), ("2026060101", 0, 2), ("2026060102", 1, 0), ("2026060103", 1, 0)}
    after = files()
    assert not [f for f in after if "2026060101" in f]
    assert {f: t for f, t in after.items() if "2026060100" not in f} == {f: t for f, t in before.items() if "02/" in f or "03/" in f}
    left = spark.read.schema(clicks.schema).parquet(f"{workdir}/h").select(*clicks.columns)
    assert left.exceptAll(clicks.where("user_id IS NULL OR user_id <> 1")).isEmpty() and left.count() == 5
    again = events.purge_users(spark, f"{workdir}/h", clicks.schema, [1]).collect()
    assert sum(r.rows_removed for r in again) == 0 and files() == after
    assert events.busiest_user(clicks) == [1] and events.busiest_user(clicks.where("user_id IS NULL")) == []


def test_retention_uses_only_the_earliest_copy(spark):
    rows = [(1, None, "2026-06-01 10:00:00", 5), (1, "2026-06-01 09:00:00", "2026-06-01 11:00:00", 5), (2, "2026-06-02 09:00:00", "2026-06-02 09:00:00", 5)]
    clicks = spark.createDataFrame(rows, "event_id long, event_ts string, received_ts string, user_id long")
    clicks = clicks.withColumn("event_ts", F.col("event_ts").cast("timestamp_ntz")).withColumn("received_ts", F.col("received_ts").cast("timestamp_ntz"))
    assert [(str(r.cohort_date), r.days_since, r.users) for r in C.user_retention(clicks).collect()] == [("2026-06-02", 0, 1)]


def test_only_repeated_events_are_brought_together(spark, workdir, monkeypatch):
    rows = [(1, "2026-06-01 09:00:00", "late"), (1, "2026-06-01 08:00:00", "first"), (2, "2026-06-01 08:00:00", "once"),
            (3, "2026-06-01 08:00:00", "written"), (4, "2026-06-01 08:00:00", "copy"), (4, "2026-06-01 08:00:00", "copy"),
            (None, "2026-06-01 09:00:00", "no id, late"), (None, "2026-06-01 08:00:00", "no id")]
    clicks = spark.createDataFrame(rows, "event_id long, received_ts string, page_url string")
    clicks = clicks.withColumn("received_ts", F.col("received_ts").cast("timestamp_ntz")).withColumn("event_ts", F.col("received_ts"))
    clicks = clicks.withColumn("datehour", F.date_format("received_ts", "yyyyMMddHH")).withColumn("property_id", F.lit("0123456789abcd"))
    written = spark.createDataFrame([(3,), (3,), (9,), (None,)], "event_id long")
    for most in (C.BROADCAST_MAX_IDS, 0):
        monkeypatch.setattr(C, "BROADCAST_MAX_IDS", most)
        kept = C.first_copies(clicks, clicks.columns, written)
        assert sorted(r.page_url for r in kept.collect()) == ["copy", "first", "no id", "once"]
    monkeypatch.undo()
    earliest, seen = C.earliest_per_event, []
    monkeypatch.setattr(C, "earliest_per_event", lambda df, *a, **k: seen.append(df.count()) or earliest(df, *a, **k))
    events.ingest_events(clicks, f"{workdir}/clean", f"{workdir}/bad")
    assert seen == [6] and spark.read.parquet(f"{workdir}/clean").count() == 5
