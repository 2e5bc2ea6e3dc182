"""Unique keys, tables that refer to each other, and tables stored by distribution key."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oracle import assert_same
from slicewright.functions.draws import permuted
from slicewright.plans import attribution, generation, linked
from slicewright.sources.specs import ColumnSpec, load_spec
from test_plans import plan, shuffles


@pytest.mark.parametrize("bits", [2, 8, 14])
def test_permutation_hits_every_number_once(spark, bits):
    numbers = [r.x for r in spark.range(2**bits).select(permuted(7, "k", F.col("id"), bits).alias("x")).collect()]
    assert sorted(numbers) == list(range(2**bits))
    assert bits == 2 or numbers != sorted(numbers)


def test_unique_columns_repeat_in_no_slice_or_batch(spark, workdir):
    spec = [ColumnSpec(1, "code", "VARCHAR", 4, is_unique=True), ColumnSpec(2, "num", "BIGINT", is_unique=True), ColumnSpec(3, "sob", "VARCHAR", 9)]
    slices = ["0", "x", "12"]
    for s in slices:
        generation.generate_in_batches(spark, spec, None, f"{workdir}/{s}", 2_500, batch_size=1_000, slice_id=s, slices=slices)
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(f"{workdir}/{s}") for s in slices])
    counts = rows.agg(F.count(F.lit(1)), F.count_distinct("code"), F.count_distinct("num"), F.max(F.length("code"))).first()
    assert tuple(counts) == (7_500, 7_500, 7_500, 4)
    assert shuffles(plan(generation.generate_rows(spark, spec, None, "x", 10, slices=slices))) == 0
    with pytest.raises(Exception, match="can't hold more"):
        generation.generate_rows(spark, spec, None, "x", 10, start=30_000, slices=slices).collect()
    with pytest.raises(Exception, match="not among the listed slices"):
        generation.generate_rows(spark, spec, None, "y", 10, slices=slices).collect()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_linked_tables_have_the_sizes_of_real_sessions(spark, data_root, name):
    assert_same(linked.generate_linked_tables(spark, f"{data_root}/{name}"), f"{data_root}/{name}", linked.LINKED_TABLES_SQL)


def test_linked_tables_are_repeatable_and_refer_to_each_other(spark, data_root, workdir):
    specs = spark.read.parquet(f"{data_root}/sf0.001/column_specs.parquet")
    session_spec, click_spec = load_spec(specs, "session_facts"), load_spec(specs, "property_views")
    _, vocab = generation.generation_inputs(spark, f"{data_root}/sf0.001")
    sizes = spark.createDataFrame([(1, 30), (700, 2), (3, 11)], "clicks long, sessions long")
    for name, order in (("a", sizes), ("b", sizes.repartition(3, "clicks"))):
        linked.write_linked_tables(spark, order, session_spec, click_spec, vocab, f"{workdir}/{name}", slices=["4", "5"])
    for table, columns in (("sessions", [c.name for c in session_spec]), ("clicks", [c.name for c in click_spec] + ["session_key"])):
        a, b = (spark.read.parquet(f"{workdir}/{name}/{table}") for name in "ab")
        assert a.columns == columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    sessions, clicks = (spark.read.parquet(f"{workdir}/a/{t}") for t in ("sessions", "clicks"))
    assert {r.sob for r in sessions.select("sob").distinct().collect()} == {"4", "5"}
    assert clicks.join(sessions, ["session_key", "sob"]).count() == clicks.count() == 30 + 1_400 + 33


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_purchases_are_credited_as_in_sql(spark, data_root, name):
    tables = f"{data_root}/{name}"
    found = attribution.purchase_attribution(spark, tables)
    assert_same(found, tables, attribution.PURCHASE_ATTRIBUTION_SQL)


def test_tables_with_one_distribution_key_join_without_a_shuffle(spark, data_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert shuffles(plan(attribution.purchase_attribution(spark, f"{data_root}/sf0.001"))) == 0
    finally:
        for name in settings:
            spark.conf.unset(name)
