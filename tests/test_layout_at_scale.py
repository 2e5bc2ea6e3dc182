"""Work is dealt out by rows, and files follow rows, not tasks."""

import glob
import os

from pyspark.sql import functions as F

from slicewright.operators import clicks as C
from slicewright.operators import fit
from slicewright.operators.generate import expand_slices
from slicewright.plans import events, layout
from slicewright.session import read_table


def test_hot_slice_is_spread_evenly(spark):
    plan = spark.range(2000).select(F.col("id").alias("slice_id"), F.lit(2).cast("long").alias("row_count"))
    plan = plan.unionByName(spark.createDataFrame([(9999, 60_000)], "slice_id long, row_count long"))
    rows = expand_slices(plan, rows_per_chunk=500, rows_per_task=5000)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 64_000 and max(sizes) <= 10_000


def test_hour_folders_have_few_files(spark, tables, workdir):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = read_table(spark, tables, "webclick_events").where("datehour < '2026060200'")
        events.ingest_events(rows, f"{workdir}/clean", f"{workdir}/bad")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    hours = glob.glob(f"{workdir}/clean/datehour=*")
    assert len(hours) > 20
    assert len(glob.glob(f"{workdir}/clean/datehour=*/*.parquet")) == len(hours)


def test_distinct_users_error_bounds(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.1", "webclick_events")
    exact = (rows.where("property_id is not null and user_id is not null and event_ts is not null")
             .groupBy("property_id", F.to_date("event_ts").alias("utc_date")).agg(F.count_distinct("user_id").alias("n")))
    off = F.abs(F.col("approx_users") - F.col("n")) / F.col("n")
    both = C.distinct_users_approx(rows).join(exact, ["property_id", "utc_date"])
    got = both.agg(F.max(off).alias("worst"), F.avg((off <= 0.05).cast("int")).alias("near"), F.count("*").alias("rows")).first()
    assert got.rows == exact.count() and got.worst <= 0.15 and got.near >= 0.95


def test_rollup_reads_only_what_it_needs(spark, tables):
    from slicewright.plans import clicks

    plan = clicks.property_daily_rollup(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "page_views" in plan and not any(c in plan for c in ("page_url", "device", "tags"))


def test_finished_folders_keep_their_files(spark, data_root, workdir):
    rows = read_table(spark, f"{data_root}/odd", "webclick_events")
    root = f"{workdir}/hours"
    rows.repartition(4).write.partitionBy("datehour").parquet(root)

    def files():
        return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/datehour=*/*.parquet")}

    layout.compact_hour_folders(spark, root, 7, schema=rows.schema)
    finished = files()
    layout.compact_hour_folders(spark, root, 7, schema=rows.schema)
    assert files() == finished
    # More clicks of one hour arrive, and only its folder is written again.
    hour = rows.agg(F.min("datehour")).first()[0]
    rows.where(F.col("datehour") == hour).repartition(1).write.mode("append").partitionBy("datehour").parquet(root)
    report = {r.datehour: r for r in layout.compact_hour_folders(spark, root, 7, schema=rows.schema).collect()}
    changed = {path for path, _ in finished.items() ^ files().items()}
    assert changed and all(f"datehour={hour}/" in path for path in changed)
    assert report[hour].rows == 2 * rows.where(F.col("datehour") == hour).count()
    assert all(r.files == -(-r.rows // 7) for r in report.values())


def test_file_count_follows_the_input(spark, tables, workdir):
    path = f"{tables}/webclick_events.parquet"
    size = os.path.getsize(path) if os.path.isfile(path) else sum(map(os.path.getsize, glob.glob(f"{path}/*.parquet")))
    report = layout.write_events_coalesced(spark, tables, target=f"{workdir}/five", bytes_per_file=-(-size // 5)).first()
    assert report.files == 5 and report.rows == read_table(spark, tables, "webclick_events").count()


def test_value_over_many_buckets_is_listed_in_runs(spark, monkeypatch):
    monkeypatch.setattr(fit, "BUCKETS_PER_RUN", 7)
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, -1).otherwise(F.col("id")).alias("key"))
    table = fit.fit_table(rows).table
    hot = table.where("_sw_hi - _sw_lo > 1").select("_sw_bucket").collect()
    assert len(hot) > 500 and sorted(r[0] for r in hot) == list(range(min(hot)[0], max(hot)[0] + 1))


def test_sessions_write_no_clicks(spark, tables):
    from slicewright.plans import clicks

    plan = clicks.sessionize_clicks(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "webclick_events" in plan or "Relation" in plan
    assert "LogicalRDD" not in plan and "Join" not in plan
