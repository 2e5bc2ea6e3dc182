"""Hard negatives for contrastive training, by slots between the positives.

An anchor's positives are its closest rows of the same label. Each sets a window
of scores, from its own down to a share of it, in which rows of other labels are
hard negatives. The windows overlap, but their upper limits cut the scores into
disjoint slots. Every task keeps the best few rows of each slot, so all windows
are answered by one pass: the best of a window are the best of its slot and the
slots below.

Anchors are taken in blocks of bounded size that every task holds, and each block
is compared with all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.indexing import with_running_offset
from .tables import written

PER_POSITIVE = 5
POSITIVES = 5
LEAST_PERCENT = 80
COMPONENTS_PER_BLOCK = 4 << 20
# Anchors whose products with a batch are held at once.
ANCHORS_AT_ONCE = 128


def whole_vectors(df: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, each component x as floor(scale * x). Rows
    with a null id, label or vector, or a null or non-finite component, are left out."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


def _by_length(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows of each vector length, without repeated rows."""
    vectors = table.column("v")
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ids, labels, lengths = table.column("vec_id").to_numpy(), table.column("label").to_numpy(), vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), length)
        if len(np.unique(ids[at])) < len(at):
            _, first = np.unique(np.column_stack([ids[at], labels[at], rows]), axis=0, return_index=True)
            at, rows = at[first], rows[first]
        # Whole numbers stay exact in products of doubles below 2 ** 53.
        yield int(length), ids[at], labels[at], rows.astype(np.float64)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` different rows of each anchor and slot; rows are (anchor, slot, -score, id)."""
    found = found[np.lexsort(found.T[::-1])]
    differs = np.diff(found, axis=0, prepend=found[:1] - 1) != 0
    found, differs = found[differs.any(axis=1)], differs[differs.any(axis=1)]
    at = np.arange(len(found))
    first = np.maximum.accumulate(np.where(differs[:, :2].any(axis=1), at, 0))
    return found[at - first < k]


def _closest(rows: DataFrame, anchors: pa.Table, k: int, limits: dict[int, list[int]] | None = None) -> DataFrame:
    """``anchor_id``, ``slot``, ``vec_id``, ``score`` and ``place`` (from 1): the best ``k``
    rows of the anchor's label or, with ``limits``, of other labels in each slot.
    Slot s holds the scores up to an anchor's limit s and above limit s + 1."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, limits))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, limits = shared.value
        blocks = {length: (*rest, _edges(limits, rest[0])) for length, *rest in _by_length(anchors)}
        best = np.empty((0, 4), np.int64)
        for batch in batches:
            found = [best]
            for length, ids, labels, vectors in _by_length(batch):
                if length not in blocks:
                    continue
                for start in range(0, len(blocks[length][0]), ANCHORS_AT_ONCE):
                    mine, own, vectors_here, edges = (part[start:start + ANCHORS_AT_ONCE] for part in blocks[length])
                    scores, alike = vectors_here @ vectors.T, own[:, None] == labels
                    allowed = alike & (mine[:, None] != ids) if limits is None else ~alike
                    for slot in range(edges.shape[1] - 1):
                        inside = allowed & (scores <= edges[:, slot, None]) & (scores > edges[:, slot + 1, None])
                        if len(ids) > k:
                            inside &= scores >= np.partition(np.where(inside, scores, -np.inf), -k, axis=1)[:, -k, None]
                        a, r = np.nonzero(inside)
                        found.append(np.column_stack([mine[a], np.full(len(a), slot), -scores[a, r].astype(np.int64), ids[r]]))
            best = _best(np.concatenate(found), k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best[:, 0], best[:, 1], best[:, 3], -best[:, 2])],
                                         names=["anchor_id", "slot", "vec_id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, slot long, vec_id long, score long").distinct()
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def _edges(limits: dict[int, list[int]] | None, anchors: np.ndarray) -> np.ndarray:
    """Each anchor's limits, then minus infinity; without limits one slot holds all scores."""
    if limits is None:
        return np.tile([np.inf, -np.inf], (len(anchors), 1))
    edges = np.full((len(anchors), max(map(len, limits.values()), default=0) + 1), -np.inf)
    for i, anchor in enumerate(anchors.tolist()):
        upper = limits.get(anchor, [])
        edges[i, :len(upper)] = upper
    return edges


def hard_negatives(rows: DataFrame, is_anchor: Column, k: int = PER_POSITIVE, positives: int = POSITIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Up to ``k`` hard negatives for each of an anchor's first ``positives`` rows of its own label.

    ``rows`` has ``vec_id``, ``label`` and ``v``, whole numbers, as ``whole_vectors``
    makes them; other columns are ignored. ``is_anchor`` is a condition on them. A
    row's score is its inner product with the anchor; only vectors of equal length
    are compared. Higher scores come first, ties go to the smaller id. A hard
    negative has another label and a score from ``least_percent`` percent of the
    positive's score up to the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Repeated rows count once; of anchors
    with one id, the smallest label and vector counts. An empty table gives no rows.
    """
    rows = written(rows.select("vec_id", "label", "v"), "vectors")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
    anchors = with_running_offset(anchors.withColumn("size", F.size("v") + 1), ["vec_id"], "size", "before")
    anchors = written(anchors.select("vec_id", "label", "v", F.floor(F.col("before") / COMPONENTS_PER_BLOCK).alias("block")), "anchors")
    results = [_of_block(rows, anchors.where(F.col("block") == r.block).drop("block").toArrow(), k, positives, least_percent)
               for r in anchors.select("block").distinct().orderBy("block").collect()]
    return reduce(DataFrame.unionByName, results) if results else rows.sparkSession.createDataFrame([], _RESULT)


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _of_block(rows: DataFrame, anchors: pa.Table, k: int, positives: int, least_percent: int) -> DataFrame:
    closest = written(_closest(rows, anchors, positives), "positives")
    # At most ``positives`` scores for each anchor of the block.
    limits: dict[int, list[int]] = {}
    for r in closest.orderBy("anchor_id", "place").select("anchor_id", "score").toLocalIterator():
        limits.setdefault(r.anchor_id, []).append(r.score)
    in_slots = _closest(rows, anchors, k, limits).select("anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    # The rows at or below a positive are those of its own slot and all lower ones.
    windows = closest.select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    below = windows.join(in_slots, "anchor_id").where(F.col("slot") >= F.col("place") - 1)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    near = F.col("positive_score") * least_percent <= F.col("negative_score") * 100
    found = below.withColumn("rank", rank).where((F.col("rank") <= k) & near)
    return written(found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives")
