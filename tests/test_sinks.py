import collections
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.operators import sinks
from slicewright.session import with_object_store
from slicewright.sources.rows import rows_inferred, rows_with_schema

SCHEMA = T.StructType([
    T.StructField("sob", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])

# Made-up rows with a leading space, a quote, a comma, a tab, a line break and an empty string.
ROWS = [
    ("001", " lead", dt.datetime(2026, 6, 1, 12, 0, 0, 123456), dt.date(2026, 6, 1)),
    ("002", 'say "hi", then\tgo', dt.datetime(1999, 12, 31, 23, 59, 59, 999999), None),
    ("003", "line\nbreak", None, dt.date(2000, 2, 29)),
    ("004", "", dt.datetime(2026, 6, 30), dt.date(2026, 6, 30)),
    ("005", None, dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)),
]


def test_tsv_round_trip_is_lossless(spark, workdir):
    df = rows_with_schema(spark, ROWS, SCHEMA)
    sinks.write_delimited(df, f"{workdir}/t", sep="\t", mode="append", null_value="\\N")
    back = sinks.read_delimited(spark, f"{workdir}/t", SCHEMA, sep="\t", null_value="\\N")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_json_partitioned_keeps_text_keys_and_microseconds(spark, workdir):
    df = rows_with_schema(spark, ROWS, SCHEMA)
    sinks.write_json(df, f"{workdir}/j", mode="append", partition_by=["sob"])
    back = sinks.read_with_schema(spark, f"{workdir}/j", SCHEMA, fmt="json")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_partition_values_stay_text(spark, workdir):
    df = rows_with_schema(spark, ROWS, SCHEMA)
    sinks.append_parquet(df, f"{workdir}/p", partition_by=["sob"])
    back = sinks.read_with_schema(spark, f"{workdir}/p", SCHEMA)
    assert sorted(r.sob for r in back.collect()) == ["001", "002", "003", "004", "005"]


def test_append_refuses_other_schema(spark, workdir):
    df = rows_with_schema(spark, ROWS, SCHEMA)
    sinks.append_parquet(df, f"{workdir}/a")
    with pytest.raises(sinks.SchemaMismatch):
        sinks.append_parquet(df.withColumn("extra", F.lit(1)), f"{workdir}/a")
    with pytest.raises(sinks.SchemaMismatch):
        sinks.append_parquet(df.withColumn("day", F.col("day").cast("string")), f"{workdir}/a")
    assert spark.read.parquet(f"{workdir}/a").count() == len(ROWS)


def test_partition_overwrite_keeps_other_folders(spark, workdir):
    df = rows_with_schema(spark, ROWS, SCHEMA)
    sinks.overwrite_partitions(df, f"{workdir}/o", ["sob"])
    sinks.overwrite_partitions(df.where("sob = '002'").union(df.where("sob = '002'")), f"{workdir}/o", ["sob"])
    counts = {r.sob: r["count"] for r in spark.read.parquet(f"{workdir}/o").groupBy("sob").count().collect()}
    assert counts == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1}


def test_rows_inferred(spark):
    df = rows_inferred(spark, [(1, "a"), (2, None)], ["key", "value"])
    assert df.schema.simpleString() == "struct<key:bigint,value:string>"


def test_object_store_settings_come_from_environment(monkeypatch):
    # Made-up keys for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "test-access")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "test-secret")

    class Builder:
        def __init__(self):
            self.conf = {}

        def config(self, k, v):
            self.conf[k] = v
            return self

    b = with_object_store(Builder(), endpoint="http://store.example:9000")
    assert b.conf["spark.hadoop.fs.s3a.access.key"] == "test-access"
    assert b.conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"


def test_scale_settings_grow_with_input():
    from slicewright.session import scale_settings
    small = scale_settings(10 * 2**30, 64)
    big = scale_settings(100 * 2**40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_tasks_get_as_many_folders_and_share_large_ones(spark, workdir, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FOLDER_FILE", 10_000)
    # One slice has nearly all rows in two folders; rows without a slice have 800 folders.
    rows = spark.range(40_800).select(
        "id", F.when(F.col("id") < 40_000, "large").alias("slice"),
        F.when(F.col("id") < 30_000, 0).when(F.col("id") < 40_000, 1).otherwise(F.col("id")).alias("day"))
    sinks.write_json(sinks.by_folder(rows, ["slice", "day"]), f"{workdir}/j", partition_by=["slice", "day"])
    files = glob.glob(f"{workdir}/j/*/*/part-*.json")
    assert len(glob.glob(f"{workdir}/j/slice=large/day=0/*.json")) > 1 and 803 <= len(files) <= 804
    per_task = collections.Counter(os.path.basename(f).split("-")[1] for f in files)
    assert max(per_task.values()) < 2 * len(files) / 8
    back = sinks.read_with_schema(spark, f"{workdir}/j", rows.schema, fmt="json")
    assert back.exceptAll(rows).isEmpty() and back.count() == 40_800


def test_folders_are_listed_by_few_tasks(spark, workdir):
    rows = spark.range(300).withColumn("day", F.col("id"))
    rows.coalesce(1).write.partitionBy("day").parquet(f"{workdir}/d")
    spark.sparkContext.setJobGroup(workdir, "listing")
    try:
        back = sinks.read_with_schema(spark, f"{workdir}/d", rows.schema)
        seen = spark.sparkContext.statusTracker()
        stages = [i for job in seen.getJobIdsForGroup(workdir) for i in seen.getJobInfo(job).stageIds]
        assert 0 < sum(seen.getStageInfo(i).numTasks for i in stages) < 100
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert back.count() == 300
