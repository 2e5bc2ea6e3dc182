"""Find which columns of a table depend on each other, and generate rows that keep these links.

The links form the tree over the columns with the greatest summed mutual
information. New rows follow the tree: the first column is drawn from its own
frequencies, every other one from its frequencies beside the value that was drawn
for the column it hangs on. Null is a value like any other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.draws import uniform_index
from ..session import scratch_path
from .generate import ROW, SLICE, base_rows

# Source rows that one list of values stands for, and so the longest list.
ROWS_PER_LIST = 1024


def _coded(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values as text in which null has a spelling of its own."""
    return df.select(*[F.to_json(F.struct(F.col(f"`{c}`").alias("v"))).alias(f"c{i}") for i, c in enumerate(columns)])


def pair_counts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``column_a``, ``column_b``, ``a``, ``b`` (coded values) and ``n``, how many rows have both."""
    columns = sorted({c for pair in pairs for c in pair})
    coded = _coded(df, columns)
    rows = coded.groupBy(*coded.columns).agg(F.count(F.lit(1)).alias("n"))
    both = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"c{columns.index(a)}").alias("a"),
                              F.col(f"c{columns.index(b)}").alias("b")) for a, b in pairs])
    return rows.select(F.explode(both).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).select("pair.*", "n")


def mutual_information(counts: DataFrame) -> DataFrame:
    """Natural-logarithm mutual information of each pair of columns in ``counts``."""
    pair = ["column_a", "column_b"]
    total, of_a, of_b = (F.sum("n").over(Window.partitionBy(*pair, *more)) for more in ([], ["a"], ["b"]))
    shares = counts.select(*pair, (F.col("n") / total).alias("p"), (of_a / total).alias("pa"), (of_b / total).alias("pb"))
    return shares.groupBy(*pair).agg(F.sum(F.col("p") * F.log(F.col("p") / (F.col("pa") * F.col("pb")))).alias("mutual_information"))


def strongest_tree(counts: DataFrame) -> list[tuple[str, str, float]]:
    """The links of the tree, strongest first; of links that are equal to nine
    decimals, the first by name. There is one row per pair of columns to choose from."""
    links = [(r.column_a, r.column_b, round(r.mutual_information, 9)) for r in mutual_information(counts).collect()]
    part, tree = {c: c for a, b, _ in links for c in (a, b)}, []
    for a, b, value in sorted(links, key=lambda link: (-link[2], link[0], link[1])):
        if part[a] != part[b]:
            joined, old = part[a], part[b]
            part = {c: joined if p == old else p for c, p in part.items()}
            tree.append((a, b, value))
    return tree


def _values_beside(counts: DataFrame) -> DataFrame:
    """For each value ``beside``: its rows, and per stretch of them which values of the other column they have."""
    before = Window.partitionBy("beside").orderBy("value")
    last = F.sum("n").over(before)
    spans = counts.select("beside", "value", (last - F.col("n")).alias("first"), last.alias("end"), F.sum("n").over(Window.partitionBy("beside")).alias("rows"))
    stretches = F.explode(F.expr(f"sequence(first DIV {ROWS_PER_LIST}, (end - 1) DIV {ROWS_PER_LIST})"))
    return spans.withColumn("stretch", stretches).groupBy("beside", "rows", "stretch").agg(F.collect_list(F.struct("end", "value")).alias("options"))


def generate_dependent(spark: SparkSession, source: DataFrame, counts: DataFrame, tree: list[tuple[str, str, float]], n_rows: int, seed: int) -> DataFrame:
    """``n_rows`` rows with the columns of ``source``, drawn along ``tree`` from the pair ``counts`` of its links."""
    columns, left = sorted({c for a, b, _ in tree for c in (a, b)}), [(a, b) for a, b, _ in tree]
    first, rows, known = columns[0], base_rows(spark, n_rows, "0"), set()
    while len(known) < len(columns):
        if known:
            a, b = next(link for link in left if len(known & set(link)) == 1)
            left.remove((a, b))
            of, new = (a, b) if a in known else (b, a)
            here = counts.where((F.col("column_a") == a) & (F.col("column_b") == b))
            here = here.select(F.col("a" if of == a else "b").alias("beside"), F.col("b" if of == a else "a").alias("value"), "n")
            beside = F.col(f"v_{columns.index(of)}")
        else:
            new, beside = first, F.lit("")
            a, b = next(link for link in left if first in link)
            here = counts.where((F.col("column_a") == a) & (F.col("column_b") == b)).groupBy(F.col("a" if first == a else "b").alias("value"))
            here = here.agg(F.sum("n").alias("n")).withColumn("beside", F.lit(""))
        path = scratch_path(spark, "values-beside")
        _values_beside(here).write.parquet(path)
        values = spark.read.parquet(path)
        rows = rows.withColumn("beside", beside).join(values.select("beside", "rows").distinct(), "beside")
        rows = rows.withColumn("draw", uniform_index(seed, new, F.col(SLICE), F.col(ROW), F.col("rows"))).drop("rows")
        rows = rows.withColumn("stretch", F.expr(f"draw DIV {ROWS_PER_LIST}")).join(values.drop("rows"), ["beside", "stretch"])
        # The first option that ends behind the drawn row.
        chosen = F.array_min(F.filter("options", lambda option: option["end"] > F.col("draw")))["value"]
        rows = rows.withColumn(f"v_{columns.index(new)}", chosen).drop("beside", "stretch", "draw", "options")
        known.add(new)
    return rows.select(*[F.from_json(f"v_{columns.index(f.name)}", f"v {f.dataType.simpleString()}")["v"].alias(f.name) for f in source.schema])


def pair_distances(source: DataFrame, generated: DataFrame) -> DataFrame:
    """Half the summed absolute differences between the shares of value pairs, per pair of columns."""
    pair = ["column_a", "column_b"]
    shares = [df.select(*pair, "a", "b", (sign * F.col("n") / F.sum("n").over(Window.partitionBy(*pair))).alias("share"))
              for df, sign in ((source, 1), (generated, -1))]
    gaps = shares[0].unionByName(shares[1]).groupBy(*pair, "a", "b").agg(F.abs(F.sum("share")).alias("gap"))
    return gaps.groupBy(*pair).agg((F.sum("gap") / 2).alias("distance"))


def all_pairs(columns: list[str]) -> list[tuple[str, str]]:
    return list(combinations(sorted(columns), 2))
