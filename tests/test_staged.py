import pytest

from oracle import assert_same
from slicewright.plans import staged as Q


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_audit_constraints(spark, data_root, tables_name):
    tables = f"{data_root}/{tables_name}"
    assert_same(Q.audit_staged_constraints(spark, tables), tables, Q.AUDIT_CONSTRAINTS_SQL)


def test_load_ready_export(spark, tables, workdir):
    assert_same(Q.load_ready_export(spark, tables, target=f"{workdir}/out"), tables, Q.LOAD_READY_EXPORT_SQL)


def test_slice_skew(spark, tables):
    assert_same(Q.slice_skew_report(spark, tables), tables, Q.SLICE_SKEW_SQL)


def test_write_clustered(spark, tables, workdir):
    rows = Q.write_clustered(spark, tables, target=f"{workdir}/c").collect()
    assert all(r.sorted for r in rows)
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{tables}/property_views.parquet").count()
    files = spark.read.parquet(f"{workdir}/c").groupBy("_metadata.file_path").agg({"sob": "count"})
    from pyspark.sql import functions as F
    per_file = spark.read.parquet(f"{workdir}/c").groupBy(F.col("_metadata.file_path")).agg(
        F.count_distinct("sob").alias("k"), F.count_if(F.col("sob").isNull()).alias("z"))
    assert all((r.k == 1 and r.z == 0) or (r.k == 0) for r in per_file.collect())
    assert files.count() == len(rows)


def test_write_json_partitioned(spark, tables, workdir):
    assert_same(Q.write_json_partitioned(spark, tables, target=f"{workdir}/j"), tables, Q.STAGED_ROWS_SQL)


def test_hash_id(spark, tables):
    assert_same(Q.hash_words(spark, tables), tables, Q.HASH_ID_SQL)


def test_schema_drift_guard(spark, tables, workdir):
    report = Q.schema_drift_guard(spark, tables, target=f"{workdir}/g")
    assert_same(report, tables, Q.SCHEMA_DRIFT_SQL)
    from slicewright.operators.sinks import existing_schema
    assert existing_schema(spark, f"{workdir}/g") is None


def test_schema_drift_guard_appends_on_match(spark, tables, workdir):
    report = Q.schema_drift_guard(spark, tables, incoming_spec="property_views", target=f"{workdir}/g")
    assert all(r.match for r in report.collect())
    assert spark.read.parquet(f"{workdir}/g").count() == spark.read.parquet(f"{tables}/property_views.parquet").count()
