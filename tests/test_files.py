import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from slicewright.operators.clicks import EVENT_COLUMNS
from slicewright.plans import clicks as Q
from slicewright.plans import events as E
from slicewright.plans import layout as L


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", newline="") as f:
        f.write(text)


# Made-up game sales rows with quoted titles, doubled quotes, empty fields and carriage returns.
SALES_A = ('Name,Platform,Year_of_Release,Genre,Publisher,NA_Sales,EU_Sales,Global_Sales,User_Score,User_Count\r\n'
           '"Tuvi, Deluxe",PC,2024,Sports,Ko Games,0.39,0.43,0.84,tbd,\n'
           ' Vel Fen,GB Neo,,Puzzle,No Games,0.18,0.09,0.62,4.4,1317\r\n')
SALES_B = ('Name,Platform,Year_of_Release,Genre,Publisher,NA_Sales,EU_Sales,Global_Sales,User_Score,User_Count\n'
           '"Kap ""Remix""",PC,2017,Racing,Ze Games,0.55,0.52,1.47,5.8,13648\n')


@pytest.fixture
def orc_events(spark, data_root, workdir):
    ev = spark.read.parquet(f"{data_root}/odd/webclick_events.parquet")
    ev.write.partitionBy("datehour").orc(f"{workdir}/orc")
    return ev, f"{workdir}/orc"


def _file_rows(spark, path, fmt):
    return [r["count"] for r in spark.read.format(fmt).load(path).groupBy("_metadata.file_path").count().collect()]


def test_compaction_in_place(spark, data_root, workdir):
    ev = spark.read.parquet(f"{data_root}/odd/webclick_events.parquet")
    root = f"{workdir}/small"
    ev.repartition(4).write.partitionBy("datehour").parquet(root)
    busiest = ev.groupBy("datehour").count().agg(F.max("count")).first()[0]
    # Folders above half the busiest size take the split path; the rest move whole.
    report = {r.datehour: r for r in L.compact_hour_folders(spark, root, 7, schema=ev.schema,
                                                            rows_per_task=busiest // 2).collect()}
    want = {r.datehour: r["count"] for r in ev.groupBy("datehour").count().collect()}
    assert {k: v.rows for k, v in report.items()} == want
    assert all(v.files == -(-v.rows // 7) for v in report.values())
    assert_same(spark.read.schema(ev.schema).parquet(root).select(*ev.columns), f"{data_root}/odd",
                "SELECT * FROM webclick_events")


def test_row_capped_and_coalesced(spark, tables, workdir):
    ev = spark.read.parquet(f"{tables}/webclick_events.parquet")
    caps = [r.rows for r in L.write_row_capped(spark, ev, f"{workdir}/cap", 999).collect()]
    assert max(caps) <= 999 and min(caps) >= 1 and sum(caps) == ev.count()
    r = L.write_coalesced(spark, ev, f"{workdir}/co", 3).first()
    assert 1 <= r.files <= 3 and r.rows == ev.count()


def test_layout_profile(spark, tables, workdir):
    prof = L.profile_event_layout(spark, tables, target=f"{workdir}/lay").collect()
    assert sum(r.rows for r in prof) == spark.read.parquet(f"{tables}/webclick_events.parquet").count()
    assert all(r.min_rows <= r.mean_rows <= r.max_rows for r in prof)


def test_ingest_hourly(spark, orc_events, workdir, data_root):
    _, src = orc_events
    out = E.ingest_hourly_orc(spark, src, f"{workdir}/clean")
    assert_same(out, f"{data_root}/odd", Q.CLEAN_EVENTS_SQL)
    bad = spark.read.parquet(f"{workdir}/clean-quarantine")
    assert bad.where(F.col("reason").isNull()).count() == 0 and bad.count() > 0


def test_upsert_any_order_is_idempotent(spark, data_root, workdir):
    odd = f"{data_root}/odd"
    events = spark.read.parquet(f"{odd}/webclick_events.parquet")
    props = spark.read.parquet(f"{odd}/properties.parquet")
    hours = sorted(r[0] for r in events.select("datehour").distinct().collect())
    runs = [hours[i::5] for i in range(5)]
    table = f"{workdir}/daily"
    for run in [runs[3], runs[0], runs[3], runs[4], runs[1], runs[2], runs[0]]:
        E.upsert_hours(spark, events, props, table, run)
    assert_same(E.read_rollup_table(spark, table), odd, Q.PROPERTY_DAILY_ROLLUP_SQL)


def test_dense_index_matches_row_number(spark):
    from slicewright.operators.indexing import with_dense_index, with_running_offset
    df = spark.range(0, 5000).select(F.pmod(F.xxhash64("id"), F.lit(1_000_003)).alias("k"), F.col("id"))
    got = {r.id: r.idx for r in with_dense_index(df, ["k", "id"], partitions=7).collect()}
    want = {r.id: i for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.k, r.id)))}
    assert got == want
    w = df.withColumn("w", F.col("id") % 3)
    got = {r.id: r.offset for r in with_running_offset(w, ["k", "id"], "w", partitions=5).collect()}
    acc, want = 0, {}
    for r in sorted(w.collect(), key=lambda r: (r.k, r.id)):
        want[r.id] = acc
        acc += r.w
    assert got == want


def test_incremental_hour_ingest(spark, data_root, workdir):
    from slicewright.streaming.events import read_ingested
    odd = f"{data_root}/odd"
    ev = spark.read.parquet(f"{odd}/webclick_events.parquet")
    ev.repartition(3).write.partitionBy("datehour").parquet(f"{workdir}/landing")
    hours = sorted(r[0] for r in ev.select("datehour").distinct().collect())
    runs = [hours[i:i + 100] for i in range(0, len(hours), 100)]
    for run in runs + runs[1:2]:
        E.ingest_new_hours(spark, f"{workdir}/landing", ev.schema, f"{workdir}/clean", run)
    assert_same(read_ingested(spark, f"{workdir}/clean", ev.select(*EVENT_COLUMNS).schema), odd, Q.CLEAN_EVENTS_SQL)


def write_lines(folder, lines):
    import os

    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/one.txt", "w") as f:
        f.write("\n".join(lines))
    return folder


def test_space_before_a_quoted_field(spark, workdir):
    from slicewright.sources import delimited

    path = write_lines(f"{workdir}/games", ["Name,Year,Sales", 'Plain,1999,0.5', ' "Rise, ""Deluxe""",2001,1.25', '"A, b",,2'])
    df = delimited.read_csv_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["string", "int", "double"]
    assert sorted(map(tuple, df.collect())) == [(' Rise, "Deluxe"', 2001, 1.25), ("A, b", None, 2.0), ("Plain", 1999, 0.5)]


def test_csv_types_fit_all_values(spark, workdir):
    from slicewright.sources import delimited

    path = write_lines(f"{workdir}/kinds", [
        "whole,big,number,day,time,flag,mixed,spaced,none",
        "1,3000000000,1e3,2026-01-02,2026-01-02,true,12, 7,",
        "-2,5,.5,2026-02-03,2026-02-03T04:05:06Z,FALSE,tbd,8,",
        "007,6,,2026-02-04,2026-02-03 04:05:06.5,,13,9,"])
    df = delimited.read_csv_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["int", "bigint", "double", "date", "timestamp", "boolean", "string", "string", "string"]
    assert sorted((r.whole, r.big, r.number, r.flag, r.mixed, r.spaced, r.none) for r in df.collect()) == [
        (-2, 5, 0.5, False, "tbd", "8", None), (1, 3000000000, 1000.0, True, "12", " 7", None), (7, 6, None, None, "13", "9", None)]
    header_only = delimited.read_csv_inferred(spark, write_lines(f"{workdir}/header", ["a,b"]))
    assert header_only.dtypes == [("a", "string"), ("b", "string")] and header_only.isEmpty()


def test_corrupt_lines_show_whatever_is_selected(spark, workdir):
    from slicewright.sources import delimited

    bad = "Bo,never,10.00,1"
    path = write_lines(f"{workdir}/staff", ["Name,Hire Date,Salary,Sick Days remaining", "Al,03/01/14,50.00,10", bad])
    df = delimited.read_staff(spark, path)
    assert sorted(map(tuple, df.select("Name", "corrupt_record").collect()), key=str) == [("Al", None), (None, bad)]
    assert df.where("corrupt_record is not null").count() == 1
