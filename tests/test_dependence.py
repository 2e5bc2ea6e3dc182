"""Links between columns against brute force, and generated rows that keep them."""

import math
from collections import Counter
from itertools import combinations

import pytest

from slicewright.operators import dependence
from slicewright.plans import linked


def test_links_equal_brute_force(spark):
    rows = [(i % 3, None if i % 3 == 0 else f"n{i % 3}", i % 5 == 0, "x") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, name string, flag boolean, same string")
    wanted = {}
    for (i, a), (j, b) in combinations(sorted(enumerate(df.columns), key=lambda c: c[1]), 2):
        both, left, right = Counter((r[i], r[j]) for r in rows), Counter(r[i] for r in rows), Counter(r[j] for r in rows)
        wanted[a, b] = sum(n / 200 * math.log(n * 200 / (left[x] * right[y])) for (x, y), n in both.items())
    counts = dependence.pair_counts(df, dependence.all_pairs(df.columns))
    found = {(r.column_a, r.column_b): r.mutual_information for r in dependence.mutual_information(counts).collect()}
    assert found.keys() == wanted.keys() and all(abs(found[k] - wanted[k]) < 1e-9 for k in wanted)
    tree = dependence.strongest_tree(counts)
    assert tree[0][:2] == ("id", "name") and len(tree) == 3
    made = dependence.generate_dependent(spark, df, counts, tree, 3_000, seed=1)
    assert made.schema.simpleString() == df.schema.simpleString() and made.count() == 3_000
    assert {tuple(r) for r in made.select("id", "name").distinct().collect()} == {r[:2] for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_generated_clicks_keep_their_links(spark, data_root, name, monkeypatch):
    monkeypatch.setattr(dependence, "ROWS_PER_LIST", 50)
    tables = f"{data_root}/{name}"
    found = linked.generate_dependent_columns(spark, tables).collect()
    source = linked.linked_click_columns(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("webclick_events", "properties")))
    n = source.count()
    assert len(found) == 7 and {c for r in found for c in (r.column_a, r.column_b)} == set(source.columns)
    for r in found:
        assert r.column_a < r.column_b
        assert r.distance <= 0.02 + math.sqrt(source.select(r.column_a, r.column_b).distinct().count() / n)
