"""Physical plans: no Python evaluation, no shuffle where none is needed,
filters and projections pushed into the scan."""

import contextlib
import io

from slicewright.plans import clicks, generation, keyvalue


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def shuffles(p: str) -> int:
    """Shuffle exchanges in a formatted plan (broadcasts excluded)."""
    return sum(1 for line in p.splitlines() if line.strip().startswith("Arguments:") and (
        "hashpartitioning" in line or "rangepartitioning" in line or "RoundRobinPartitioning" in line
        or "SinglePartition" in line))


def no_python(p: str) -> bool:
    return "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_generated_rows_need_no_shuffle(spark, data_root):
    small = f"{data_root}/sf0.001"
    spec, vocab = generation.generation_inputs(spark, small)
    p = plan(generation.generate_rows(spark, spec, vocab, "3", 10_000))
    assert no_python(p)
    assert shuffles(p) == 0
    assert "BroadcastHashJoin" in p


def test_filter_and_projection_reach_the_scan(spark, tables):
    p = plan(keyvalue.filter_key_below(spark, tables))
    assert "PushedFilters: [IsNotNull(key), LessThan(key,10)]" in p
    p = plan(clicks.events_per_property(spark, tables))
    assert "ReadSchema: struct<property_id:string>" in p


def test_aggregations_combine_before_the_shuffle(spark, tables):
    from slicewright.operators.text import word_count
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    for df in (clicks.events_per_property(spark, tables), clicks.tags_per_event(spark, tables), word_count(lines)):
        p = plan(df)
        assert "partial_count" in p and no_python(p)


def test_dimension_join_is_broadcast(spark, tables):
    p = plan(clicks.events_per_family(spark, tables))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_no_python_anywhere_in_click_jobs(spark, tables):
    for job in (clicks.sessionize_clicks, clicks.property_daily_rollup, clicks.top_properties_daily,
                clicks.locale_normalized_counts, clicks.distinct_users_approx):
        assert no_python(plan(job(spark, tables)))


def test_top_k_does_not_sort_everything(spark, tables):
    p = plan(clicks.top_actions(spark, tables))
    assert "TakeOrderedAndProject" in p


def test_hour_range_prunes_folders(spark, data_root, workdir):
    from slicewright.sources.hourly import read_hours
    ev = spark.read.parquet(f"{data_root}/sf0.001/webclick_events.parquet")
    ev.write.partitionBy("datehour").parquet(f"{workdir}/h")
    df = read_hours(spark, f"{workdir}/h", ev.schema, "2026060200", "2026060223")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(datehour" in p and "2026060200" in p
    assert df.count() == ev.where("datehour BETWEEN '2026060200' AND '2026060223'").count()
    assert df.schema["datehour"].dataType.simpleString() == "string"


def test_hour_list_reads_only_named_folders(spark, data_root, workdir):
    from slicewright.sources.hourly import read_hour_list
    ev = spark.read.parquet(f"{data_root}/sf0.001/webclick_events.parquet")
    ev.write.partitionBy("datehour").parquet(f"{workdir}/h")
    hours = ["2026060105", "2026060106", "2099010100"]
    df = read_hour_list(spark, f"{workdir}/h", ev.schema, hours)
    assert all("datehour=20260601" in f for f in df.inputFiles())
    assert df.count() == ev.where(ev.datehour.isin(hours)).count()
    assert read_hour_list(spark, f"{workdir}/h", ev.schema, ["2099010100"]).count() == 0


def test_sessions_first_shuffle_by_user_and_hour(spark, tables):
    p = plan(clicks.sessionize_clicks(spark, tables))
    assert "hashpartitioning(user_id" in p and ", _b" in p


def test_global_sort_splits_repeated_keys(spark, tables):
    p = plan(keyvalue.sort_global(spark, tables))
    ranges = [line for line in p.splitlines() if "rangepartitioning" in line]
    assert ranges and all("_tie" in line for line in ranges)
