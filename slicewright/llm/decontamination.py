"""Benchmark decontamination: find the words of documents that repeat test items.

A window is ten consecutive words of a test item, or the whole of a shorter one.
The different windows form a hash set that every task holds. A document's words
are numbered by the items' vocabulary and hashed window by window; a window whose
hash is in the set is compared word by word before it counts as a hit.

The set is built from at most ``ITEM_BYTES_PER_PASS`` bytes of items. Larger
benchmarks take several passes, each adding its hits to those found before.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.indexing import with_running_offset
from ..session import read_table
from .tables import written

WINDOW_WORDS = 10
ITEM_BYTES_PER_PASS = 16 << 20
BLOCK_BYTES = 4 << 20

# A-Z become a-z; all other ASCII characters but a-z and 0-9 part words.
_FOLD = bytes(b if b > 0x7F or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "struct<words: long, spans: array<struct<first: long, count: long>>, items: array<string>>"
_FOUND_TYPE = pa.struct([("words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("count", pa.int64())]))), ("items", pa.list_(pa.string()))])


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, block by block, so that a long one needs little memory."""
    text, start = text.translate(_FOLD), 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _hashes(ids: np.ndarray, n: int, factor: np.uint64) -> np.ndarray:
    """A hash of the ``n`` words from each place on."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for k in range(n):
        out = (out + ids[k:k + len(out)].astype(np.uint64)) * factor
    return out ^ (out >> np.uint64(32))


class Windows:
    """The different windows of some test items, by hash."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple, set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for block in _words(text) for w in block]
            n = min(len(ids), window_words)
            for i in range(len(ids) - n + 1 if n else 0):
                found.setdefault(tuple(ids[i:i + n]), set()).add(item)
        self.sets = []
        for n in sorted({len(w) for w in found}):
            windows = np.array([w for w in found if len(w) == n], np.int32)
            factor = _SPREAD
            while True:
                # Another factor, should two windows share a hash.
                hashes = _hashes(windows.ravel(), n, factor)[::n]
                order = np.argsort(hashes)
                if (np.diff(hashes[order]) > 0).all():
                    break
                factor += np.uint64(2)
            likely = np.zeros(1 << max(16, math.ceil(math.log2(len(windows))) + 3), bool)
            likely[hashes & np.uint64(len(likely) - 1)] = True
            owners = [found[tuple(w)] for w in windows[order].tolist()]
            self.sets.append((n, factor, hashes[order], windows[order], likely, owners))

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
        """Per window length: where windows occur in ``ids``, which they are, and all windows' items."""
        for n, factor, hashes, windows, likely, owners in self.sets:
            here = _hashes(ids, n, factor)
            at = np.flatnonzero(likely[here & np.uint64(len(likely) - 1)])
            which = np.minimum(np.searchsorted(hashes, here[at]), len(hashes) - 1)
            same = np.ones(len(at), bool)
            for k in range(n):
                same &= ids[at + k] == windows[which, k]
            yield n, at[same], which[same], owners


def _search(windows: Windows, texts: list[bytes], before: list[dict | None]) -> pa.StructArray:
    """What ``windows`` finds in some texts, added to what was found before."""
    number, each = windows.vocabulary.get, []
    for text in texts:
        # Zero is no word of any item, so no window crosses from one text to the next.
        each.append(np.concatenate([*(np.fromiter(map(number, block, repeat(0)), np.int32, len(block)) for block in _words(text)), np.zeros(1, np.int32)]))
    starts = np.cumsum([0, *map(len, each)])
    ids = np.concatenate(each)
    change = np.zeros(len(ids) + 1, np.int64)
    owners = [set((f or {}).get("items") or ()) for f in before]
    for n, at, which, items in windows.hits(ids):
        np.add.at(change, at, 1)
        np.add.at(change, at + n, -1)
        text = np.searchsorted(starts, at, side="right") - 1
        for pair in np.unique(text * len(items) + which).tolist():
            owners[pair // len(items)].update(items[pair % len(items)])
    covered = np.cumsum(change) > 0
    found = []
    for t, earlier in enumerate(before):
        mine = covered[starts[t]:starts[t + 1] - 1]
        for span in (earlier or {}).get("spans") or ():
            mine[span["first"]:span["first"] + span["count"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], mine, [False])).astype(np.int8))).reshape(-1, 2)
        spans = [{"first": a, "count": b - a} for a, b in edges.tolist()]
        found.append({"words": len(mine), "spans": spans, "items": sorted(owners[t] - {None})})
    return pa.array(found, _FOUND_TYPE)


def _item_groups(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """Test items in groups of bounded size; an item above the bound is a group of
    its own. Without any item there is one empty group."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    items = with_running_offset(items.withColumn("bytes", F.octet_length("text")), ["item", "text"], "bytes", "before")
    items = written(items.select("item", "text", F.floor(F.col("before") / ITEM_BYTES_PER_PASS).alias("number")), "items")
    groups = [r.number for r in items.select("number").distinct().orderBy("number").collect()]
    for group in groups or [0]:
        yield [(r.item, r.text.encode()) for r in items.where(F.col("number") == group).collect()]


def _with_hits(docs: DataFrame, benchmark: DataFrame, text_col: str, window_words: int, item_id_col: str, item_text_col: str) -> DataFrame:
    """``row`` with all of the document, its ``text``, and what was ``found`` in it."""
    out = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.lit(None).cast(_FOUND).alias("found"))
    for number, items in enumerate(_item_groups(benchmark, item_id_col, item_text_col)):
        windows = docs.sparkSession.sparkContext.broadcast(Windows(items, window_words))

        def search(batches: Iterable[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start, size, texts = 0, 0, [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
                for end, text in enumerate(texts, 1):
                    size += len(text)
                    if size >= BLOCK_BYTES or end == len(texts):
                        part = batch.slice(start, end - start)
                        found = _search(windows.value, texts[start:end], part.column("found").to_pylist())
                        yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), found], names=["row", "text", "found"])
                        start, size = end, 0

        out = (written(out, "searched") if number else out).mapInArrow(search, out.schema)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window_words: int = WINDOW_WORDS, item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """What each document repeats of the test items, one row per row of ``docs``.

    Returns the document's id, ``n_words``, ``n_hit`` (words inside any window of
    an item), ``n_items`` and ``items_sha256`` (the items with a window in the
    document; their ids as text, sorted and joined by commas), ``contaminated``,
    ``items`` and ``spans`` (first word and number of words of each hit stretch).

    A-Z count as a-z; words are runs of a-z, 0-9 and non-ASCII characters. A null
    or empty text has no words. A repeated document is judged each time, a repeated
    item counts once, and an item without id is searched for but not listed. Other
    columns are ignored. An empty benchmark leaves all documents clean.
    """
    docs = docs.select(F.col(id_col), F.col(text_col))
    found = _with_hits(docs, benchmark, text_col, window_words, item_id_col, item_text_col)
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["count"])
    return found.select(
        F.col("row").getField(id_col).alias(id_col), F.col("found.words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "found.items", "found.spans")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given stretches of words."""
    def cut(text: str, stretches) -> str:
        text = text.encode()
        words, kept, start = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_FOLD))], [], 0
        for stretch in stretches:
            kept.append(text[start:words[stretch["first"]][0]])
            start = words[stretch["first"] + stretch["count"] - 1][1]
        return b"".join([*kept, text[start:]]).decode()

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)])


def decontaminated(docs: DataFrame, benchmark: DataFrame, most_hit: float = 0.5, text_col: str = "text",
                   window_words: int = WINDOW_WORDS, item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without what they repeat of the test items: documents of whose words
    more than ``most_hit`` are hit are dropped, others lose the hit stretches. All
    columns stay as they are, whatever their names; only the text is changed, and
    only where something was hit. Hits are found as ``contamination`` says."""
    found = _with_hits(docs, benchmark, text_col, window_words, item_id_col, item_text_col)
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["count"])
    kept = found.where(n_hit <= F.col("found.words") * most_hit)
    text = F.when(n_hit > 0, _without(F.coalesce("text", F.lit("")), F.when(n_hit > 0, F.col("found.spans")).otherwise(F.array()))).otherwise(F.col("text"))
    return kept.select(*[(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of ``documents`` repeats of the ``benchmark`` items."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


DOCUMENT_CONTAMINATION_SQL = r"""
WITH texts AS (
  SELECT 'd' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'b', item_id, text FROM benchmark
), w AS (
  SELECT kind, id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM texts
), wanted AS (
  SELECT DISTINCT id AS item, len(w[i:i + 9]) AS size, w[i:i + 9] AS win
  FROM (SELECT id, w, unnest(range(1, greatest(len(w) - 9, 1) + 1)) AS i FROM w WHERE kind = 'b' AND len(w) > 0)
), places AS (
  SELECT id, size, i, w[i:i + size - 1] AS win
  FROM (SELECT id, w, size, unnest(range(1, len(w) - size + 2)) AS i FROM w, (SELECT DISTINCT size FROM wanted) WHERE kind = 'd')
), hits AS (
  SELECT id, i, size, item FROM places JOIN wanted USING (size, win)
), hit_words AS (
  SELECT id, count(DISTINCT word) AS n_hit FROM (SELECT id, unnest(range(i, i + size)) AS word FROM hits) GROUP BY id
), items AS (
  SELECT id, list_sort(list(DISTINCT item::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT w.id AS doc_id, len(w.w)::BIGINT AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit, coalesce(len(items), 0)::BIGINT AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM w LEFT JOIN hit_words USING (id) LEFT JOIN items USING (id) WHERE kind = 'd'
"""
