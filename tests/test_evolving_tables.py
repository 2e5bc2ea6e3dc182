"""Appending under renamed, widened and added columns."""

import glob

import pytest

from slicewright.operators.sinks import SchemaMismatch
from slicewright.sources.evolving import append_evolving, read_evolving


def test_old_and_new_rows_read_as_one_table(spark, workdir):
    root = f"{workdir}/t"
    append_evolving(spark.createDataFrame([(1, "view", ("ios",), [1]), (None, None, None, None)], "n int, action string, device struct<os:string>, l array<int>"), root)
    first = set(glob.glob(f"{root}/layout=1/*.parquet"))
    wide = "n long, what string, device struct<model:string,os:string>, l array<long>, extra string"
    append_evolving(spark.createDataFrame([(2**40, "click", ("m", "x"), [2**40], "e")], wide), root, renamed={"action": "what"})
    append_evolving(spark.createDataFrame([(3, "buy")], "n long, what string"), root)
    rows = read_evolving(spark, root)
    assert rows.dtypes == spark.createDataFrame([], wide).dtypes
    assert sorted(map(str, rows.collect())) == sorted(map(str, spark.createDataFrame(
        [(1, "view", (None, "ios"), [1], None), (None,) * 5, (2**40, "click", ("m", "x"), [2**40], "e"), (3, "buy", None, None, None)], wide).collect()))
    assert set(glob.glob(f"{root}/layout=1/*.parquet")) == first and len(glob.glob(f"{root}/layout=*")) == 2


@pytest.mark.parametrize("schema", ["n string, action string", "n short, action string", "n double, action int"])
def test_a_load_that_would_lose_values_changes_nothing(spark, workdir, schema):
    root = f"{workdir}/t"
    append_evolving(spark.createDataFrame([(1, "view")], "n int, action string"), root)
    before = sorted(glob.glob(f"{root}/**", recursive=True))
    with pytest.raises(SchemaMismatch):
        append_evolving(spark.createDataFrame([], schema), root)
    with pytest.raises(SchemaMismatch):
        append_evolving(spark.createDataFrame([], "n int, b string"), root, renamed={"a": "b"})
    assert sorted(glob.glob(f"{root}/**", recursive=True)) == before
