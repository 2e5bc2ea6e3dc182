"""Cross-entropy difference: how much better a target model predicts a text than
a background model does.

Both are models of the next character after three others. They share one
vocabulary, the characters of the target texts, and are matched in all else: the
same order, the same smoothing, and counts scaled to the same total. Counts cover
every document and are summed by Spark; no task or driver holds a whole model.
Documents are scored in blocks: a block asks for the differences of the n-grams
that occur in it and nothing else. Tables of n-grams and of target documents grow
with the corpus, so they are joined by merging at every size and never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .tables import written

ORDER = 4
MIN_CHARACTER_USES = 5
SMOOTHING = 5.0  # weight of the single character's share against the counts after its context
BLOCK_BYTES = 6 << 20
TALLY_NGRAMS = 1 << 19
_UNKNOWN, _EDGE = 1, 2


class CharacterIds:
    """Characters of the shared vocabulary as numbers of 16 bits; all others are one unknown."""

    def __init__(self, characters: list[int]):
        self._codes = np.array(sorted(characters), np.uint32)

    def ngrams(self, text: str | None) -> np.ndarray:
        """The n-gram that ends at each character, packed into 64 bits, with edges before the first one."""
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        ids = np.full(len(codes) + ORDER - 1, _EDGE, np.uint64)
        if len(codes) and len(self._codes):
            at = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
            ids[ORDER - 1:] = np.where(self._codes[at] == codes, at + _EDGE + 1, _UNKNOWN)
        elif len(codes):
            ids[ORDER - 1:] = _UNKNOWN
        grams = np.zeros(len(codes), np.uint64)
        for j in range(ORDER):
            grams = (grams << np.uint64(16)) | ids[j:j + len(codes)]
        return grams


def vocabulary(texts: DataFrame) -> CharacterIds:
    """The characters that ``text`` uses often enough: fewer than 2 ** 16 of them, the most frequent."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = "".join(t or "" for t in batch.column("text").to_pylist())
            codes, uses = np.unique(np.frombuffer(texts.encode("utf-32-le", "surrogatepass"), np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(uses)], names=["code", "uses"])

    uses = (texts.select("text").mapInArrow(count, "code long, uses long").groupBy("code").agg(F.sum("uses").alias("uses"))
            .where(F.col("uses") >= MIN_CHARACTER_USES).orderBy(F.desc("uses"), "code").limit(2**16 - 4))
    return CharacterIds([r.code for r in uses.collect()])


def _tally(texts: Iterable[tuple[pa.Scalar, pa.Scalar]], characters: CharacterIds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of some texts, and their uses in all and in target texts.
    They are summed up every ``TALLY_NGRAMS``, so a large block needs little memory."""
    grams, uses, aimed = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    waiting, marks, size = [], [], 0

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate([grams, *waiting]), return_inverse=True)
        ones = np.concatenate([np.full(len(w), m, np.int64) for w, m in zip([grams[:0], *waiting], [0, *marks])])
        new = at[len(grams):]
        return (found, np.bincount(at, np.concatenate([uses, np.ones(len(new))]), len(found)).astype(np.int64),
                np.bincount(at, np.concatenate([aimed, ones]), len(found)).astype(np.int64))

    for text, target in texts:
        waiting.append(characters.ngrams(text.as_py()))
        marks.append(int(target.as_py()))
        size += len(waiting[-1])
        if size >= TALLY_NGRAMS:
            grams, uses, aimed = summed()
            waiting, marks, size = [], [], 0
    return summed()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the name of their block in ``block``; a block ends with the text that brings it to ``BLOCK_BYTES``."""
    partition, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
        ends = before + np.cumsum(sizes)
        names = pa.array([f"{partition}-{n}" for n in ((ends - sizes) // BLOCK_BYTES).tolist()], pa.string())
        before = int(ends[-1]) if len(ends) else before
        yield batch.set_column(batch.schema.get_field_index("block"), "block", names)


def loss_differences(df: DataFrame, characters: CharacterIds, id_col: str = "doc_id", text_col: str = "text",
                     target_col: str = "is_target") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score`` for every row of ``df``.

    ``score`` is the mean over the text's characters of the background model's
    loss less the target model's, in nats: above 0 the text is more like the rows
    where ``is_target`` is true than like all rows. A null or empty text scores
    0, and so does every text if there is no target. Repeated rows each get a
    row; an empty table gives none.
    """
    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                     F.coalesce(F.col(target_col), F.lit(False)).alias("is_target"), F.lit("").alias("block"))
    docs = written(docs.mapInArrow(_blocks, docs.schema), "blocks")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-grams of each part of a block, with their uses in all and in target texts."""
        for batch in batches:
            blocks = batch.column("block").to_pylist()
            start = 0
            while start < len(blocks):
                end = start + 1
                while end < len(blocks) and blocks[end] == blocks[start]:
                    end += 1
                grams, uses, aimed = _tally(zip(batch.column("text")[start:end], batch.column("is_target")[start:end]), characters)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([blocks[start]] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(uses), pa.array(aimed)],
                    names=["block", "gram", "uses", "aimed"])
                start = end

    counted = written(docs.select("block", "text", "is_target").mapInArrow(count, "block string, gram long, uses long, aimed long"), "block-ngrams")
    differences = _differences(counted)
    asked = counted.select("block", "gram").distinct().join(differences.hint("merge"), "gram")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["gram"].to_numpy())
        grams, gains = known["gram"].to_numpy()[order], known["gain"].to_numpy()[order]
        sizes, scores = [], []
        for text in texts["text"]:
            own = characters.ngrams(text.as_py()).view(np.int64)
            sizes.append(len(own))
            scores.append(float(gains[np.searchsorted(grams, own)].mean()) if len(own) else 0.0)
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array(sizes, pa.int64()), "score": pa.array(scores, pa.float64())})

    return (docs.select("block", "doc_id", "text").groupBy("block").cogroup(asked.groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, score double"))


def _differences(counted: DataFrame) -> DataFrame:
    """``gain`` of each ``gram``: the log of its last character's probability
    after the others, in the target model less in the background model."""
    totals = counted.agg(F.sum("uses").alias("uses"), F.sum("aimed").alias("aimed")).first()
    scale = (totals.aimed or 0) / max(totals.uses or 0, 1)  # the background counts as if it were as long as the target
    grams = counted.groupBy("gram").agg((F.sum("uses") * F.lit(scale)).alias("uses"), F.sum("aimed").cast("double").alias("aimed"))
    grams = written(grams.withColumn("context", F.shiftrightunsigned("gram", 16)).withColumn("last", F.col("gram").bitwiseAND(0xFFFF)), "ngrams")
    # One row per character of the vocabulary, which has at most 2 ** 16.
    single = grams.groupBy("last").agg(F.sum("uses").alias("u"), F.sum("aimed").alias("a"))
    everything, size = Window.partitionBy(), max(totals.aimed or 0, 1)
    single = single.withColumn("kinds", F.count(F.lit(1)).over(everything)).select(
        "last", *(((F.col(c) + 1) / (F.lit(size) + F.col("kinds"))).alias(c) for c in ("u", "a")))
    contexts = grams.groupBy("context").agg(F.sum("uses").alias("uses_before"), F.sum("aimed").alias("aimed_before"))
    likely = lambda uses, share, before: F.log((F.col(uses) + SMOOTHING * F.col(share)) / (F.col(before) + SMOOTHING))
    gain = likely("aimed", "a", "aimed_before") - likely("uses", "u", "uses_before")
    return (grams.join(contexts.hint("merge"), "context").join(F.broadcast(single), "last")
            .select("gram", (gain if totals.aimed else F.lit(0.0)).alias("gain")))


def marked_targets(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``is_target``, true for all that ``labels`` call good and null for others."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    return documents.join(good.hint("merge"), "doc_id", "left")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to those labelled as good ones."""
    marked = marked_targets(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels"))
    return loss_differences(marked, vocabulary(marked.where("is_target")))
