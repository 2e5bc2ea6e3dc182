"""Exact top-k search by inner product, as a join between Voronoi cells.

Every vector belongs to the cell of the pivot it makes the smallest angle with.
A cell is summed up by its widest angle and its shortest and longest vector,
which bound the product of any query with any vector in it. A query's own bound
is its k-th best product among a bounded sample, and it needs only the cells that
can reach this bound.

Queries of one cell go together, and so do cells of queries that need much the
same data, as it is then sent once. Each such block gets the cells that its
queries need and no others, in parts of bounded size, and each part is solved by
one matrix product. How much this saves depends on the vectors: those in tight
clusters meet few others, while for vectors in random directions of many
dimensions hardly any cell can be ruled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .tables import written

K = 5
PIVOTS = 64
SAMPLE = 2_048
BLOCK_QUERIES = 2_048
PART_VECTORS = 16_384
# Sending a row to one more block takes about as long as this many products.
PRODUCTS_PER_SENT_ROW = 1_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as rows; whole numbers below 2 ** 53 stay exact through products of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The angle of each vector with each pivot; a zero vector has the widest with all."""
    norms = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(pivots, axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        cosines = np.where(norms > 0, vectors @ pivots.T / norms, -1.0)
    return np.arccos(np.clip(cosines, -1, 1))


def quantized(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, each component x as floor(scale * x); rows whose
    vector is null or has null or non-finite components are left out."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return df.where(x.isNotNull() & F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


def top_products(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k``
    highest inner products of each query with other vectors, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``v``, whole numbers; only vectors of equal
    length are compared. ``is_query`` is a condition on ``vec_id``. A query's own
    id is never among its results. Of rows with the same id, the one with the
    greatest vector counts. With fewer than ``k`` others, all are returned; an
    empty table gives no rows.
    """
    vectors = vectors.groupBy("vec_id").agg(F.max("v").alias("v"))
    vectors = written(vectors.withColumn("dims", F.size("v")), "vectors")
    results = [_best(*replicated(vectors.where(F.col("dims") == row.dims).drop("dims"), is_query, k), k)
               for row in vectors.select("dims").distinct().orderBy("dims").collect()]
    if not results:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _blocks(needed: np.ndarray, asking: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The cells whose queries are solved together, given which cells each one's
    queries need, and the queries and rows of each cell. Two join where sending
    their common rows once saves more than their queries' products with each
    other's rows cost."""
    blocks = []
    for cell in sorted(np.flatnonzero(asking), key=lambda c: -rows[needed[c]].sum()):
        savings = []
        for members in blocks:
            theirs, mine = needed[members].any(axis=0), needed[cell]
            fits = asking[members].sum() + asking[cell] <= BLOCK_QUERIES
            extra = asking[cell] * rows[theirs & ~mine].sum() + asking[members].sum() * rows[mine & ~theirs].sum()
            savings.append(PRODUCTS_PER_SENT_ROW * rows[theirs & mine].sum() - extra if fits else 0)
        if savings and max(savings) > 0:
            best = int(np.argmax(savings))
            blocks[best] = np.append(blocks[best], cell)
        else:
            blocks.append(np.array([cell]))
    return blocks


def replicated(vectors: DataFrame, is_query, k: int) -> tuple[DataFrame, DataFrame]:
    """The queries and the vectors that may be among their ``k`` best, both with
    the ``block``, ``split`` and ``part`` in which they meet."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample_ids, sample_rows = sample["vec_id"].to_numpy(), _matrix(sample["v"])
    pivots = sample_rows[:PIVOTS]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("v"))
                angles = _angles(rows, pivots)
                cells = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells), pa.array(angles[np.arange(len(rows)), cells]), pa.array(np.linalg.norm(rows, axis=1))],
                    names=["vec_id", "v", "cell", "angle", "norm"])

    placed = written(vectors.mapInArrow(assign, "vec_id long, v array<long>, cell long, angle double, norm double"), "cells")
    # One row per pivot.
    summary = (placed.groupBy("cell").agg(F.max("angle").alias("angle"), F.min("norm").alias("low"), F.max("norm").alias("high"), F.count(F.lit(1)).alias("n"))
               .orderBy("cell").toPandas())
    cells, widest, low, high = (summary[c].to_numpy() for c in ("cell", "angle", "low", "high"))

    def needs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells that may hold a result of a query, by the query's own cell."""
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, ids = _matrix(batch.column("v")), batch.column("vec_id").to_numpy()
            seen = np.where(ids[:, None] == sample_ids, -np.inf, rows @ sample_rows.T)
            least = np.partition(seen, -k, axis=1)[:, -k] if seen.shape[1] >= k else np.full(len(rows), -np.inf)
            cosine = np.cos(np.maximum(_angles(rows, pivots)[:, cells] - widest - 1e-6, 0))
            most = np.linalg.norm(rows, axis=1)[:, None] * np.where(cosine > 0, high, low) * cosine + 1e-3
            query, cell = np.nonzero(most >= least[:, None])
            home = batch.column("cell").to_numpy()[query]
            pairs = np.unique(np.stack([home, cells[cell]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["home", "cell"])

    queries = written(placed.where(is_query), "queries")
    rows, asking = np.zeros(len(pivots), np.int64), np.zeros(len(pivots), np.int64)
    needed = np.zeros((len(pivots), len(pivots)), bool)
    rows[cells] = summary["n"]
    # At most one row per pivot, and one per pair of pivots.
    for cell, count in queries.groupBy("cell").count().collect():
        asking[cell] = count
    for home, cell in queries.mapInArrow(needs, "home long, cell long").distinct().collect():
        needed[home, cell] = True

    asked_in, sent_to = [], []
    for block, members in enumerate(_blocks(needed, asking, rows)):
        wanted = needed[members].any(axis=0)
        splits = math.ceil(asking[members].sum() / BLOCK_QUERIES)
        parts = max(1, math.ceil(rows[wanted].sum() / PART_VECTORS))
        asked_in += [(int(cell), block, splits, parts) for cell in members]
        sent_to += [(int(cell), block, splits, parts) for cell in np.flatnonzero(wanted)]
    places = "cell long, block long, splits long, parts long"
    one_split, one_part = (F.pmod(F.xxhash64("vec_id"), n) for n in ("splits", "parts"))
    each_split, each_part = (F.explode(F.expr(f"sequence(0L, {n} - 1)")) for n in ("splits", "parts"))
    asked = queries.join(F.broadcast(spark.createDataFrame(asked_in, places)), "cell").select(
        "block", one_split.alias("split"), each_part.alias("part"), "vec_id", "v")
    sent = placed.join(F.broadcast(spark.createDataFrame(sent_to, places)), "cell").select(
        "block", each_split.alias("split"), one_part.alias("part"), "vec_id", "v")
    return asked, sent


def _best(asked: DataFrame, sent: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest products of each query with the vectors sent to it."""

    def solve(asking: pa.Table, data: pa.Table) -> pa.Table:
        """The best ``k`` of one part for each query of one block."""
        query_ids, ids = asking["vec_id"].to_numpy(), data["vec_id"].to_numpy()
        found = [np.empty(0, np.int64)] * 3
        if len(query_ids) and len(ids):
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], _matrix(data["v"])[order]
            queries_at, data_at, scores = [], [], []
            for start in range(0, len(query_ids), 256):
                product = _matrix(asking["v"][start:start + 256]) @ rows.T
                product[query_ids[start:start + 256, None] == ids] = -np.inf
                least = np.partition(product, -k, axis=1)[:, -k:].min(axis=1) if len(ids) > k else np.full(len(product), -np.inf)
                q, d = np.nonzero((product >= least[:, None]) & np.isfinite(product))
                queries_at.append(q + start), data_at.append(d), scores.append(product[q, d])
            q, d, s = map(np.concatenate, (queries_at, data_at, scores))
            best = np.lexsort((ids[d], -s, q))
            q, d, s = q[best], d[best], s[best]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            found = [query_ids[q[place < k]], ids[d[place < k]], s[place < k].astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    meeting = ["block", "split", "part"]
    near = (asked.groupBy(*meeting).cogroup(sent.groupBy(*meeting))
            .applyInArrow(solve, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest others of every fiftieth embedding."""
    return top_products(quantized(read_table(spark, tables_dir, "embeddings")), F.col("vec_id") % 50 == 0)
