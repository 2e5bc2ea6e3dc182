"""Classes of near-duplicate documents.

Texts that are equal share one node. Nodes whose dart signatures agree on a band
meet in a bucket, where every member is first compared with two pivots, which
settles buckets of up to three texts and puts most near copies into one class at
little cost. The texts of larger buckets that still hold several classes are then
compared exactly: similar texts must share one of their rarest shingles, so each
pair that does is looked at, and no other pair can be similar. A comparison counts
shared shingles exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .darts import band_hashes, chunks, signatures, weighted_shingles
from .tables import numbered, written

MIN_SIMILARITY = 0.8
PIVOT_TURNS = 2  # the second one, with other pivots, leaves fewer classes to compare exactly


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in chunks(texts):
            pieces, owner = weighted_shingles(texts[start:end])
            sizes = np.bincount(owner, minlength=end - start)
            bands = band_hashes(signatures(pieces, owner, end - start))
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands.shape[1], 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[start:end], batch.column("same")[start:end], pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(bands[sizes > 0].ravel()))], names=["id", "same", "size", "bands"])


def _piece_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in chunks(texts):
            pieces, owner = weighted_shingles(texts[start:end])
            order = np.argsort(owner, kind="stable")
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=end - start))]).astype(np.int32)
            values = (pieces[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node")[start:end], pa.ListArray.from_arrays(offsets, pa.array(values))],
                                             names=["node", "pieces"])


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for the nodes of ``links`` (``a``, ``b``)."""
    edges = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("root")), "roots")
    while True:
        near = (edges.join(roots, edges.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        closer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        # A root may have found a smaller root itself: follow it at once.
        over = closer.select(F.col("node").alias("next"), F.col("next").alias("further"))
        following = written(closer.join(over, "next", "left").select("node", "old", F.least("next", F.coalesce("further", "next")).alias("root")), "roots")
        roots = following.select("node", "root")
        if following.where("root <> old").isEmpty():
            return roots


def near_duplicate_classes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``df``.

    Documents are in one class when a chain of texts, each at least
    ``min_similarity`` like the next, leads from one to the other; the class is
    named by its smallest id. Similarity is the weighted Jaccard similarity of
    five-word shingles. Equal texts are always in one class, so all null and
    empty texts are too. Null ids stay null and name a class only if it has no
    others. Repeated rows each get a row; an empty table gives none.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("same", F.unhex(F.md5("text")))
    sketches = written(texts.mapInArrow(_sketches, "id long, same binary, size long, bands array<long>"), "sketches")
    nodes = written(sketches.groupBy("same").agg(F.min("id").alias("first_id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
                    .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")

    placed = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = written(placed.join(shared, "bucket").withColumn("class", F.col("node")), "buckets")
    classes = members.select("node", "class").distinct()
    wanted = classes.select("node").join(nodes.select("node", "same"), "node")
    pieces = written(texts.drop("id").join(wanted, "same").dropDuplicates(["node"]).select("node", "text")
                     .mapInArrow(_piece_sets, "node long, pieces array<int>"), "shingle-sets")

    for turn in range(PIVOT_TURNS + 1):
        pairs = _pivot_pairs(members, min_similarity, turn) if turn < PIVOT_TURNS else _rare_piece_pairs(members, pieces, min_similarity)
        merged = connected(written(_links(pairs, pieces, min_similarity), "similar")).withColumnRenamed("node", "class")
        classes = written(classes.join(merged, "class", "left").select("node", F.coalesce("root", "class").alias("class")), "classes")
        if turn < PIVOT_TURNS:
            members = written(_unsettled(members.drop("class").join(classes, "node")), "buckets")
            pieces = written(pieces.join(members.select("node").distinct(), "node", "left_semi"), "shingle-sets")

    named = nodes.select("node", "same", "first_id").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = named.groupBy("class").agg(F.min("first_id").alias("class_id"))
    return (sketches.select(F.col("id").alias("doc_id"), "same")
            .join(named.join(names, "class").select("same", "class_id"), "same").select("doc_id", "class_id"))


def _unsettled(members: DataFrame) -> DataFrame:
    """The rows of ``members`` in buckets of several classes in which two pivots left pairs uncompared."""
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    return members.join(buckets.where("n > 3 and low < high").select("bucket"), "bucket", "left_semi")


def _pivot_pairs(members: DataFrame, min_similarity: float, turn: int) -> DataFrame:
    """Every member of a bucket with the bucket's two pivots, if their classes differ."""
    # The same texts are pivots in all buckets that they share, which saves comparisons.
    order, one = F.xxhash64("node", F.lit(turn)), F.struct("node", "class", "size")
    pivots = (members.groupBy("bucket").agg(F.array(F.min_by(one, order), F.max_by(one, order)).alias("pivots"))
              .select("bucket", F.explode(F.array_distinct("pivots")).alias("pivot")))
    alike = F.least("size", "pivot.size") >= min_similarity * F.greatest("size", "pivot.size")
    return (members.join(pivots, "bucket").where((F.col("class") != F.col("pivot.class")) & alike)
            .select("node", "class", F.col("pivot.node").alias("other"), F.col("pivot.class").alias("other_class")).distinct())


def _rare_piece_pairs(members: DataFrame, pieces: DataFrame, min_similarity: float) -> DataFrame:
    """All pairs of different classes among ``members`` that can be similar.

    With every text's pieces in one order, the rarest first, the first piece that
    two texts share has all others they share behind it. So it stands early
    enough in both to leave room for as many as similar texts of their sizes
    share. What a large family has in common stands last and pairs nobody.
    """
    uses = pieces.select("node", F.explode("pieces").alias("piece"))
    shared = uses.groupBy("piece").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    ordered = uses.join(shared, "piece").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("uses", "piece"))).alias("shared"))
    # "room" counts a piece and those behind it; pieces that no other text has stand before all of these.
    rare = (members.select("node", "class", "size").distinct().join(ordered, "node")
            .select("node", "class", "size", F.size("shared").alias("n"), F.posexplode("shared").alias("at", "one"))
            .select("node", "class", "size", (F.col("n") - F.col("at")).alias("room"), "one.piece"))
    slack = 1e-6  # for rounding
    rare = written(rare.where(F.col("room") >= min_similarity * F.col("size") - slack), "rare-shingles")
    share = min_similarity / (1 + min_similarity)
    shorter = rare.where(F.col("room") >= 2 * share * F.col("size") - slack).select(
        "piece", *(F.col(c).alias(f"other_{c}") for c in ("node", "class", "size", "room")))
    once = (F.col("other_size") < F.col("size")) | ((F.col("other_size") == F.col("size")) & (F.col("other_node") < F.col("node")))
    enough = F.least("room", "other_room") >= share * (F.col("size") + F.col("other_size")) - slack
    return (rare.join(shorter, "piece").where((F.col("class") != F.col("other_class")) & once & enough)
            .select("node", "class", F.col("other_node").alias("other"), "other_class").distinct())


def _links(pairs: DataFrame, pieces: DataFrame, min_similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between the classes of which ``pairs`` has similar texts."""
    common = F.size(F.array_intersect("pieces", "other_pieces"))
    return (pairs.join(pieces, "node")
            .join(pieces.select(F.col("node").alias("other"), F.col("pieces").alias("other_pieces")), "other")
            .where(common >= min_similarity * (F.size("pieces") + F.size("other_pieces") - common))
            .select(F.col("class").alias("a"), F.col("other_class").alias("b")).distinct())


def one_of_each_class(df: DataFrame, **options) -> DataFrame:
    """The rows of ``df``, one for each class of near duplicates, with all their
    columns, whatever these are called. Null and empty texts are one class."""
    rows, row = numbered(df)
    classes = near_duplicate_classes(rows, id_col=row, **options)
    return rows.join(classes.where("doc_id = class_id").select(F.col("doc_id").alias(row)), row, "left_semi").select(*df.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
