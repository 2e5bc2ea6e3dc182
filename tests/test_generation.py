import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from oracle import sql_list
from slicewright.functions.generators import add_months
from slicewright.operators.generate import column_rule, expand_slices, SLICE
from slicewright.plans import generation as G
from slicewright.session import read_table
from slicewright.sources.specs import load_spec

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _vocab(spark, tables):
    return {r.word for r in read_table(spark, tables, "vocab_words").collect()}


def test_slice_rows_follow_rules(spark, small, workdir):
    df = G.generate_slice_parquet(spark, small, target=f"{workdir}/s", slice_id="7", n_rows=2500)
    rows = df.collect()
    assert len(rows) == 2500
    words = _vocab(spark, small)
    import hashlib
    hashes = {hashlib.sha256((" " + w).encode()).hexdigest()[50:64] for w in words}
    start = add_months(AS_OF, -120)
    for r in rows:
        assert all(v is not None for v in r)
        assert r.sob == "7"
        assert 100 <= r.page_views <= 1000
        assert start <= r.utc_date <= AS_OF
        assert r.property_id in hashes
        assert r.mobile_device_locale[0] == " " and r.mobile_device_locale[1:] in words
        assert r.core_action[0] == " " and r.core_action[1:] in words
        assert re.fullmatch(r"\S+ \S+", r.property_name)
    assert 0.4 < sum(r.is_logged_in for r in rows) / len(rows) < 0.6
    assert df.columns == ["property_id", "property_name", "sob", "is_logged_in", "mobile_device_locale",
                          "page_views", "property_family", "utc_date", "core_action"]


def test_zero_and_one_rows(spark, small, workdir):
    assert G.generate_slice_parquet(spark, small, target=f"{workdir}/z", n_rows=0).count() == 0
    assert G.generate_slice_parquet(spark, small, target=f"{workdir}/o", n_rows=1).count() == 1


def test_same_rows_for_any_batching(spark, small, workdir):
    one = G.gen_batches_resume(spark, small, n_rows=2501, batch_size=5000, target=f"{workdir}/a")
    many = G.gen_batches_resume(spark, small, n_rows=2501, batch_size=1000, target=f"{workdir}/b", stop_after=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    ledger = spark.read.parquet(f"{workdir}/b/_batches").collect()
    assert sorted(r.batch for r in ledger) == [0, 1, 2]
    assert sorted(r.rows for r in ledger) == [501, 1000, 1000]


def test_resume_after_stop_repeats_nothing(spark, small, workdir):
    spec, vocab = G.generation_inputs(spark, small)
    target = f"{workdir}/r"
    assert G.generate_in_batches(spark, spec, vocab, target, 2500, 1000, max_batches=2) == 2
    assert G.generate_in_batches(spark, spec, vocab, target, 2500, 1000) == 1
    assert G.generate_in_batches(spark, spec, vocab, target, 2500, 1000) == 0
    assert spark.read.parquet(target).count() == 2500


def test_dispatch_rules(spark, tables):
    spec = {c.name: c for c in load_spec(read_table(spark, tables, "column_specs"), "dispatch_cases")}
    expected = {"event_time": "timestamp", "user_id": "int", "video_name": "hashed_id", "userId": "word",
                "sob_id": "slice", "retry_count": "int_type", "unit_price": "scaled", "loaded_at": "timestamp",
                "tiny_flag": "int_type", "Notes": "word", "brand_family": "person_name"}
    for name, rule in expected.items():
        assert column_rule(spec[name]) == rule, name
    with pytest.raises(ValueError):
        column_rule(spec["geo_shape"])


def test_unknown_type_fails_generation(spark, small, workdir):
    with pytest.raises(ValueError):
        G.generate_slice_parquet(spark, small, target=f"{workdir}/x", spec_name="dispatch_cases", n_rows=5)


def test_expand_slices_chunks_exactly(spark):
    plan = spark.createDataFrame([("a", 23), ("b", 0), ("c", 7), ("d", 1)], "slice_id string, row_count long")
    got = sorted((r[0], r[1]) for r in expand_slices(plan, rows_per_chunk=5, rows_per_task=6).collect())
    want = sorted([("a", i) for i in range(23)] + [("c", i) for i in range(7)] + [("d", 0)])
    assert got == want


def test_expand_slices_rejects_negative(spark):
    plan = spark.createDataFrame([("a", -1)], "slice_id string, row_count long")
    with pytest.raises(ValueError):
        expand_slices(plan)


def test_equal_slices(spark, small, workdir):
    rows = G.generate_equal_slices(spark, small, target=f"{workdir}/e", first=998, count=4, rows_per_slice=30).collect()
    assert sorted((r.sob, r.folder, r.row_count) for r in rows) == [
        ("1000", "slice-1000", 30), ("1001", "slice-1001", 30), ("998", "slice-998", 30), ("999", "slice-999", 30)]
    rows = G.generate_equal_slices(spark, small, target=f"{workdir}/f", first=7, count=1, rows_per_slice=3).collect()
    assert [(r.folder, r.row_count) for r in rows] == [("slice-007", 3)]


def test_skewed_slices_match_plan(spark, tables, workdir):
    plan_id = read_table(spark, tables, "slice_plans").agg(F.min("plan_id")).first()[0]
    got = {r.sob: r.row_count for r in G.generate_skewed_slices(spark, tables, target=f"{workdir}/k").collect()}
    want = {}
    for p, _, s, n in sql_list(tables, G.SCAN_SLICE_PLAN_SQL):
        if p == plan_id:
            want[str(s)] = want.get(str(s), 0) + n
    assert got == {k: v for k, v in want.items() if v > 0}


def test_slice_replay_stats(spark, tables, workdir):
    rows = G.slice_replay_stats(spark, tables, target=f"{workdir}/rp").collect()
    want = dict(sql_list(tables, "SELECT sob, count(*) FROM property_views WHERE sob IS NOT NULL GROUP BY sob"))
    assert {r.sob: r.rows for r in rows} == want
    for r in rows:
        assert 0 <= r.logged_in_rows <= r.rows
        assert 100 * r.rows <= r.total_page_views <= 1000 * r.rows


def test_partition_overwrite_rerun(spark, tables, workdir):
    spec, vocab = G.generation_inputs(spark, tables)
    target = f"{workdir}/p"
    G.write_slices(spark, G.staged_slice_plan(spark, tables), spec, vocab, target, mode="dynamic")
    chosen = spark.createDataFrame([("7",), ("12",), ("99",)], "slice_id string")
    G.rerun_slices(spark, spec, vocab, target, chosen, 5, seed=7)
    got = {r.sob: r["count"] for r in G.read_slices(spark, spec, target).groupBy("sob").count().collect()}
    want = dict(sql_list(tables, "SELECT sob, count(*) FROM property_views WHERE sob IS NOT NULL GROUP BY sob"))
    want.update({"7": 5, "12": 5, "99": 5})
    assert got == want


def test_tsv_load_table_round_trip(spark, small, workdir):
    table = "gen_tsv_" + workdir.rsplit("-", 1)[-1].replace("_", "")
    df = G.generate_tsv_load_table(spark, small, n_rows=800, table=table, text_root=f"{workdir}/t",
                                   table_location=f"{workdir}/tbl")
    spec, vocab = G.generation_inputs(spark, small)
    want = sorted(map(tuple, G.generate_rows(spark, spec, vocab, "0", 800).collect()))
    assert sorted(map(tuple, df.collect())) == want
    again = G.generate_tsv_load_table(spark, small, n_rows=800, table=table, text_root=f"{workdir}/t")
    assert again.count() == 1600


def test_gen_like_table_keeps_schema(spark, small):
    df = G.gen_like_table(spark, small, n_rows=50)
    src = read_table(spark, small, "property_views")
    assert df.schema.simpleString() == src.schema.simpleString()
    assert df.count() == 50
    assert df.where(" OR ".join(f"`{c}` IS NULL" for c in df.columns)).count() == 0


def test_positional_partitioned(spark, small, workdir):
    df = G.generate_positional_partitioned(spark, small, n_rows=300, slice_id="5", target=f"{workdir}/pp")
    assert df.schema.simpleString() == ("struct<Col1:string,Col2:string,Col3:string,Col4:boolean,Col5:string,"
                                        "Col6:int,Col7:string,Col8:date,Col9:string>")
    rows = df.collect()
    assert len(rows) == 300 and all(r.Col3 == "5" and 1 <= r.Col6 <= 100 for r in rows)
    assert all(v is not None for r in rows for v in r)


def test_column_generators(spark, small):
    n = 3000
    ints = [r.value for r in G.gen_int_column(spark, small, n_rows=n).collect()]
    assert min(ints) >= 100 and max(ints) <= 1000
    small_ints = [r.value for r in G.gen_int_column(spark, small, spec_name="positional", position=6, n_rows=n).collect()]
    assert set(small_ints) == set(range(1, 101))
    bools = [r.value for r in G.gen_boolean_column(spark, small, n_rows=n).collect()]
    assert 0.45 < sum(bools) / n < 0.55
    dates = [r.value for r in G.gen_date_column(spark, small, n_rows=n).collect()]
    assert min(dates) >= add_months(AS_OF, -120) and max(dates) <= AS_OF
    ts = [r.value for r in G.gen_timestamp_column(spark, small, n_rows=n).collect()]
    start = dt.datetime.combine(add_months(AS_OF, -120), dt.time())
    assert all(start <= t <= dt.datetime.combine(AS_OF, dt.time()) and t.microsecond == 0 for t in ts)
    days = [r.value for r in G.gen_day_column(spark, small, n_rows=n).collect()]
    utc = [d.astimezone(dt.timezone.utc) for d in days]
    assert all(u.hour == 0 and u.minute == 0 and u.second == 0 for u in utc)
    assert min(utc).date() >= dt.date(2013, 1, 1) and max(utc).date() <= AS_OF
    keys = G.gen_ordinal_key_column(spark, small, n_rows=250, batch_size=100).collect()
    assert [(r.row, r.value) for r in keys] == [(i, str(i % 100)) for i in range(250)]
    names = [r.value for r in G.gen_person_name_column(spark, small, n_rows=n).collect()]
    assert all(re.fullmatch(r"[A-Z][a-z]+ [A-Z][a-z]+", v) for v in names)


def test_word_and_id_columns(spark, small):
    words = _vocab(spark, small)
    vals = [r.value for r in G.gen_words_column(spark, small, n_rows=500).collect()]
    assert all(v[0] == " " and v[1:] in words for v in vals)
    three = [r.value for r in G.gen_words_column(spark, small, n_rows=200, k=3).collect()]
    assert all(v.count(" ") >= 3 for v in three)
    ids = G.gen_hashed_id_column(spark, small, n_rows=20000).collect()
    assert all(re.fullmatch(r"[0-9a-f]{14}", r.value) for r in ids)
    assert len({r.value for r in ids}) <= len(words)


def test_repeatable_across_partitioning(spark, small):
    a = sorted(map(tuple, G.gen_int_column(spark, small, n_rows=1000).collect()))
    b = sorted(map(tuple, G.gen_int_column(spark, small, n_rows=1000).repartition(7).collect()))
    assert a == b


def test_fitted_rows_follow_frequencies(spark, tables):
    src = read_table(spark, tables, "property_views")
    gen = G.fit_and_generate_like(spark, tables, n_rows=30000)
    assert gen.schema == src.schema or gen.schema.simpleString() == src.schema.simpleString()
    n_src = src.count()
    src_share = {r.sob: r["count"] / n_src for r in src.groupBy("sob").count().collect()}
    gen_share = {r.sob: r["count"] / 30000 for r in gen.groupBy("sob").count().collect()}
    assert set(gen_share) <= set(src_share)
    assert max(abs(gen_share.get(k, 0) - v) for k, v in src_share.items()) < 0.02
    for c in src.columns:
        assert gen.select(c).subtract(src.select(c)).count() == 0, c
    src_null = src.where(F.col("property_id").isNull()).count() / n_src
    gen_null = gen.where(F.col("property_id").isNull()).count() / 30000
    assert abs(src_null - gen_null) < 0.01


def test_rows_with_spec_rejects_nulls(spark, tables):
    spec = load_spec(read_table(spark, tables, "column_specs"), "positional")
    good = (" a", "Bo Lane", "3", True, " w", 7, " x", dt.date(2020, 1, 1), " y")
    assert G.rows_with_spec(spark, [good], spec).count() == 1
    with pytest.raises(Exception):
        G.rows_with_spec(spark, [good[:6] + (None,) + good[7:]], spec).collect()
    with pytest.raises(Exception):
        G.rows_with_spec(spark, [good[:5] + ("seven",) + good[6:]], spec).collect()


def test_constant_rows_and_schema_guard(spark, tables, workdir):
    from slicewright.operators.sinks import SchemaMismatch
    spec = load_spec(read_table(spark, tables, "column_specs"), "constant_rows")
    df = G.append_constant_rows(spark, spec, f"{workdir}/c", runs=3)
    rows = df.collect()
    assert len(rows) == 6 and all(v == "0" for r in rows for v in r)
    from slicewright.sources.specs import ColumnSpec
    other = [ColumnSpec(i, f"C{i}", "CHARACTER VARYING") for i in range(1, 5)]
    with pytest.raises(SchemaMismatch):
        G.append_constant_rows(spark, other, f"{workdir}/c")
    assert spark.read.parquet(f"{workdir}/c").count() == 6


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_slice_plan_parsing_matches_sql(spark, data_root, name):
    from oracle import assert_same
    tables = f"{data_root}/{name}"
    assert_same(G.scan_slice_plan(spark, tables), tables, G.SCAN_SLICE_PLAN_SQL)
    assert_same(G.slice_plan_summary(spark, tables), tables, G.SLICE_PLAN_SUMMARY_SQL)


def test_big_slice_spreads_over_tasks(spark):
    plan = spark.createDataFrame([("hot", 60_000), ("cold", 10)], "slice_id string, row_count long")
    rows = expand_slices(plan, rows_per_chunk=1_000, rows_per_task=5_000)
    per_task = rows.groupBy(F.spark_partition_id().alias("p"), SLICE).count().collect()
    hot_tasks = [r for r in per_task if r[SLICE] == "hot"]
    assert len(hot_tasks) >= 6
    assert max(r["count"] for r in hot_tasks) <= 20_000
    assert sum(r["count"] for r in hot_tasks) == 60_000


def test_timestamps_ignore_session_time_zone(spark, small):
    utc = sorted(r.value for r in G.gen_timestamp_column(spark, small, n_rows=300).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(r.value for r in G.gen_timestamp_column(spark, small, n_rows=300).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other


@pytest.mark.parametrize("n", [0, 1, 1000, 1001])
def test_batch_edges_write_exactly_n(spark, small, workdir, n):
    df = G.gen_batches_resume(spark, small, n_rows=n, batch_size=1000, target=f"{workdir}/b{n}")
    assert df.count() == n


def test_fit_length_cuts_to_declared_lengths(spark, small, workdir):
    plain = G.generate_slice_parquet(spark, small, target=f"{workdir}/a", n_rows=300)
    fitted = G.generate_slice_parquet(spark, small, target=f"{workdir}/b", n_rows=300, fit_length=True)
    assert max(len(r.property_id) for r in plain.collect()) == 14
    assert max(len(r.property_id) for r in fitted.collect()) == 10
    assert all(len(r.core_action) <= 20 and len(r.property_name) <= 100 for r in fitted.collect())


def test_growing_a_batched_dataset_completes_its_last_batch(spark, small, workdir):
    spec, vocab = G.generation_inputs(spark, small)
    target = f"{workdir}/grown"
    G.generate_in_batches(spark, spec, vocab, target, 2500, 1000)
    assert G.generate_in_batches(spark, spec, vocab, target, 5000, 1000) == 3
    assert spark.read.parquet(target).count() == 5000
    with pytest.raises(ValueError):
        G.generate_in_batches(spark, spec, vocab, target, 5000, 900)
    with pytest.raises(ValueError):
        G.generate_in_batches(spark, spec, vocab, target, 100, 1000)


def test_short_decimals_fit_their_type(spark, small):
    source = spark.createDataFrame([], "a decimal(4,2), b decimal(3,0), c double")
    vocab = G.generation_inputs(spark, small)[1]
    rows = G.generate_like(spark, source, vocab, 200).collect()
    assert len(rows) == 200 and all(1 <= r.a <= 10 and r.b <= 100 and 1 <= r.c <= 10 for r in rows)
