import pytest

from oracle import assert_same
from slicewright.plans import keyvalue as Q

CASES = [
    (Q.filter_key_below, Q.FILTER_KEY_BELOW_SQL),
    (Q.kv_filter_sorted_format, Q.KV_FILTER_SORTED_FORMAT_SQL),
    (Q.sort_global, Q.SORT_GLOBAL_SQL),
    (Q.kv_value_audit, Q.KV_VALUE_AUDIT_SQL),
    (Q.temp_view_sql, Q.TEMP_VIEW_SQL),
    (Q.join_records_kv, Q.JOIN_RECORDS_KV_SQL),
]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables_name, job, sql):
    tables = f"{data_root}/{tables_name}"
    assert_same(job(spark, tables), tables, sql)


def test_sort_orders_keys_nulls_first(spark, tables):
    keys = [r.key for r in Q.sort_global(spark, tables).collect()]
    nulls = [k for k in keys if k is None]
    rest = keys[len(nulls):]
    assert None not in rest and rest == sorted(rest)


def test_sorted_format_is_ordered(spark, tables):
    keys = [r.key for r in Q.kv_filter_sorted_format(spark, tables).collect()]
    assert keys == sorted(keys)


def test_write_text_format(spark, tables, workdir):
    assert_same(Q.write_text_format(spark, tables, target=f"{workdir}/t"), tables, Q.WRITE_TEXT_FORMAT_SQL)


def test_records_view(spark):
    rows = Q.records_view(spark, 100).collect()
    assert [(r.key, r.value) for r in rows] == [(i, f"val_{i}") for i in range(1, 101)]
    assert spark.table("records").count() == 100


def test_table_append_twice(spark, tables, workdir):
    from oracle import sql_rows, spark_rows
    df = Q.table_append(spark, tables, times=2, location=f"{workdir}/tbl")
    want = sql_rows(tables, Q.TABLE_APPEND_SQL)
    assert spark_rows(df) == want + want


def test_kv_table_load(spark, tables, workdir):
    from pyspark.sql import functions as F
    from oracle import sql_rows, spark_rows
    kv = spark.read.parquet(f"{tables}/kv_pairs.parquet")
    line = F.concat_ws("\x01", F.coalesce(F.col("key").cast("string"), F.lit("\\N")), F.coalesce("value", F.lit("\\N")))
    kv.select(line.alias("value")).write.text(f"{workdir}/kv_text")
    name = "kv_" + workdir.rsplit("-", 1)[-1].replace("_", "")
    df = Q.kv_table_load(spark, f"{workdir}/kv_text", table=name, loads=2, location=f"{workdir}/kv_tbl")
    want = sql_rows(tables, "SELECT key, value FROM kv_pairs")
    assert spark_rows(df) == want + want


def test_scan_table(spark, tables, workdir):
    from slicewright.sources import catalog
    name = "kv_scan_" + workdir.rsplit("-", 1)[-1].replace("_", "")
    catalog.append_to_table(spark.read.parquet(f"{tables}/kv_pairs.parquet"), name, f"{workdir}/tbl")
    assert_same(catalog.scan_table(spark, name), tables, Q.SCAN_TABLE_SQL)
