"""Phrase collocations by Toivonen's sampling method.

A sample of the documents proposes phrases that may be frequent. One pass over
all documents then counts every phrase whose two parts, the phrase without its
last and without its first word, were both proposed. That covers the proposals
and their negative border, the shortest phrases that were not proposed. Where a
border phrase proves frequent, longer phrases around it have not been counted
yet, and another pass counts just those. Phrases have at most four words, so
this closes after three such passes at the latest.

These passes count 64-bit hashes, which are much smaller than phrases. Two phrases
with one hash only make it look more frequent, so what stays below the limit is
surely rare, and a last pass counts the few others by their text. Between passes
the frequent hashes are kept as a bit field of fixed size. A phrase that shares a
bit with another is counted without need, but none is missed, and all results
are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .tables import written

MAX_WORDS = 4
LEAST = 30
TOP = 2_000
SAMPLE_ONE_IN = 8
FIELD_BITS = 27
BLOCK_BYTES = 3 << 20
# Texts that are copied out of an Arrow batch at once.
TEXTS_AT_ONCE = 500
ROWS_PER_BATCH = 100_000

# A-Z become a-z, tabs become spaces, and what ends a piece becomes a line break.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
# An odd number that spreads sums of word hashes over 64 bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _marked(places: np.ndarray, field: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Those of ``places`` (a mask) whose hash is marked in ``field``; all of them without one."""
    if field is None:
        return places
    where, out = np.flatnonzero(places), np.zeros(len(places), bool)
    at = keys[where] >> np.uint64(64 - FIELD_BITS)
    out[where] = (field[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0
    return out


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Folded texts of one language each, put together to about ``BLOCK_BYTES``;
    longer texts are cut where a piece ends."""
    waiting, size = defaultdict(list), 0
    for part in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE)):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
            text, start = text.translate(_FOLD), 0
            while start <= len(text):
                end = text.find(b"\n", start + BLOCK_BYTES)
                end = len(text) if end < 0 else end
                waiting[lang].append(text[start:end])
                size += end - start
                start = end + 1
                if size >= BLOCK_BYTES:
                    yield from ((k, b"\n".join(v)) for k, v in waiting.items())
                    waiting, size = defaultdict(list), 0
    yield from ((k, b"\n".join(v)) for k, v in waiting.items())


def _distinct(ids: np.ndarray, at: np.ndarray, n: int, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the ``n``-word phrases starting at ``at``: where each different one occurs, and how often."""
    key, size = ids[at].astype(np.int64), n_ids
    for k in range(1, n):
        if size * n_ids >= 2**63:
            key, different = pd.factorize(key)
            size = len(different)
        key, size = key * n_ids + ids[at + k], size * n_ids
    key, different = pd.factorize(key)
    where = np.empty(len(different), np.int64)
    where[key] = at
    return where, np.bincount(key, minlength=len(different))


class _Phrases:
    """The words of a block of text and the phrases they form."""

    def __init__(self, lang: str, block: bytes) -> None:
        tokens = pc.split_pattern(pa.array([block.replace(b"\n", b" \n ")], pa.large_binary()).cast(pa.large_string()), " ")
        tokens = tokens.flatten().dictionary_encode()
        self.words, ids = tokens.dictionary, tokens.indices.to_numpy()
        self.ids = ids[ids != self.words.index("").as_py()]
        self.inside = self.ids != self.words.index("\n").as_py()
        self.lang = np.uint64(xxhash.xxh3_64_intdigest(lang))

    def keys(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, a hash of the phrase from each place on; its last two bits give the length."""
        spellings = self.words.cast(pa.large_binary()).to_pylist()
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings))[self.ids]
        sums = each
        for n in range(1, MAX_WORDS + 1):
            if n > 1:
                sums = sums[:-1] * _SPREAD + each[n - 1:]
            yield n, ((sums ^ self.lang) * _SPREAD) & ~np.uint64(3) | np.uint64(n - 1)

    def texts(self, at: np.ndarray, n: int) -> tuple[pa.Array, np.ndarray]:
        """The different ``n``-word phrases that start at the given places, and how often each does."""
        where, counts = _distinct(self.ids, at, n, len(self.words))
        parts = [self.words.take(pa.array(self.ids[where + k])) for k in range(n)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()), counts


def _frequent_hashes(docs: DataFrame, least: int, field: np.ndarray | None = None, earlier: np.ndarray | None = None) -> DataFrame:
    """``key`` of the frequent phrases whose two parts are marked in ``field`` and were not both in ``earlier``."""
    fields = docs.sparkSession.sparkContext.broadcast((field, earlier))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, earlier = fields.value
        for lang, block in _blocks(batches):
            phrases = _Phrases(lang, block)
            may, counted = phrases.inside, phrases.inside & (earlier is not None)
            for n, keys in phrases.keys():
                if n > 1:
                    may, counted = may[:-1] & may[1:], counted[:-1] & counted[1:]
                places, different = pd.factorize(keys[may & ~counted])
                table = pa.table({"key": different.view(np.int64), "f": np.bincount(places, minlength=len(different))})
                yield from table.to_batches(max_chunksize=ROWS_PER_BATCH)
                if n < MAX_WORDS:
                    may, counted = _marked(may, field, keys), _marked(counted, earlier, keys)

    counts = docs.mapInArrow(count, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
    keys = written(counts.where(F.col("f") >= least).select("key"), "phrase-hashes")
    fields.destroy()
    return keys


def _field(keys: DataFrame) -> np.ndarray:
    """A bit field of ``2 ** FIELD_BITS`` bits that marks the given hashes."""
    keys = keys.select(F.shiftrightunsigned("key", 64 - FIELD_BITS).alias("bit")).select(
        F.shiftright("bit", 6).alias("at"), F.expr("shiftleft(1L, CAST(bit & 63 AS INT))").alias("bits"))
    # At most 2 ** (FIELD_BITS - 6) rows, however many hashes there are.
    marks = keys.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    field = np.zeros(2 ** (FIELD_BITS - 6), np.uint64)
    field[marks["at"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return field


def _frequent_texts(docs: DataFrame, least: int, field: np.ndarray) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of the frequent phrases among those
    marked in ``field``; the empty phrase has the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            phrases = _Phrases(lang, block)
            found, may = [(0, pa.array([""]), np.array([phrases.inside.sum()]))], phrases.inside
            for n, keys in phrases.keys():
                may = _marked(may[:-1] & may[1:] if n > 1 else may, shared.value, keys)
                found.append((n, *phrases.texts(np.flatnonzero(may), n)))
            for n, texts, counts in found:
                table = pa.table({"lang": pa.repeat(lang, len(texts)), "phrase": texts, "words": pa.repeat(pa.scalar(n, pa.int32()), len(texts)), "f": counts})
                yield from table.to_batches(max_chunksize=ROWS_PER_BATCH)

    counts = docs.mapInArrow(count, "lang string, phrase string, words int, f long")
    counts = counts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return written(counts.where((F.col("f") >= least) | (F.col("words") == 0)), "phrases")


def frequent_phrases(docs: DataFrame, least: int = LEAST, lang_col: str = "lang", text_col: str = "text",
                     sample_one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """All phrases of one to four words that occur at least ``least`` times in a
    language: ``lang``, ``phrase`` (joined by spaces), ``words`` and ``f``, its
    occurrences, overlaps included. The empty phrase has the language's number of
    words.

    A-Z count as a-z. Punctuation and line ends part the text into pieces, which
    no phrase crosses. A null language is ``und``, a null text is empty, repeated
    rows count each time, and other columns are ignored. The sample only decides
    how much is counted at first, never the result.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = docs.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(sample_one_in)) == 0)
    expected = least / sample_one_in
    field, earlier = _field(_frequent_hashes(sample, max(2, int(expected - expected**0.5)))), None
    frequent = np.zeros_like(field)
    while earlier is None or (field != earlier).any():
        keys = _frequent_hashes(docs, least, field, earlier)
        frequent |= _field(keys)
        # The longest phrases have no longer ones around them.
        earlier, field = field, field | _field(keys.where(F.col("key").bitwiseAND(3) < MAX_WORDS - 1))
    return _frequent_texts(docs, least, frequent)


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of two to four words that occurs ``a`` times is cut into two parts
    that occur ``l`` and ``r`` times; its score is 2,000,000 a / (l + r), rounded
    down, at its weakest cut (of equal ones the first). A phrase that mostly
    occurs within a longer one, four times out of five, is left out. Ties go to
    the more frequent phrase, then by the phrase's bytes. ``n`` is the number of
    words in the language. Texts are read as ``frequent_phrases`` says; an empty
    table gives no rows.
    """
    phrases = frequent_phrases(docs, least, lang_col, text_col)
    candidates = phrases.where(F.col("words") > 1).select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))

    def joined(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    k = F.col("k")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), k).alias("first"), joined(k + 1, F.col("words") - k).alias("rest"))
    known = phrases.select("lang", F.col("phrase").alias("part"), "f")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(part), F.col("f").alias(count)), ["lang", part])
    # Products may pass 64 bits.
    score = F.expr("CAST(CAST(2000000 AS DECIMAL(18, 0)) * CAST(a AS DECIMAL(19, 0)) DIV CAST(l + r AS DECIMAL(20, 0)) AS LONG)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every shorter phrase of two or more words inside a candidate.
    within = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(w, i, n), ' '))))")
    longer = (candidates.where(F.col("words") > 2).select("lang", F.explode(within).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    wide = "CAST({} AS DECIMAL(19, 0)) * {}"
    swallowed = F.coalesce(F.expr(f"{wide.format('longer', 100)} >= {wide.format('a', 80)}"), F.lit(False))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(~swallowed).select("lang", "phrase", "a", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    # One row per language.
    words = phrases.where(F.col("words") == 0).select("lang", F.col("f").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))


DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), w AS (
  SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda x: x <> '') AS w FROM pieces
), n AS (
  SELECT lang, sum(len(w))::BIGINT AS n FROM w GROUP BY lang
), f AS (
  SELECT lang, k, w[i:i + k - 1] AS w, count(*) AS f
  FROM (SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM w, range(1, 5) t(k)) GROUP BY ALL HAVING count(*) >= 30
), cuts AS (
  SELECT c.lang, c.w, c.f AS a, l.k, l.f AS l, r.f AS r, 2000000::HUGEINT * c.f // (l.f + r.f) AS score
  FROM f c JOIN f l ON l.lang = c.lang AND l.k < c.k AND l.w = c.w[1:l.k] JOIN f r ON r.lang = c.lang AND r.w = c.w[l.k + 1:]
), weakest AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, w ORDER BY score, k) = 1
), inner_phrases AS (
  SELECT DISTINCT c.lang, c.w[i:i + size - 1] AS w, c.f FROM f c, range(2, 4) t(size), range(1, 4) s(i) WHERE size < c.k AND i + size - 1 <= c.k
), kept AS (
  SELECT lang, array_to_string(w, ' ') AS phrase, a, l, r, score FROM weakest
  WHERE NOT EXISTS (FROM inner_phrases i WHERE i.lang = weakest.lang AND i.w = weakest.w AND 100 * i.f >= 80 * weakest.a)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM kept
)
SELECT lang, rank, phrase, a, l, r, n, score::BIGINT AS score FROM ranked JOIN n USING (lang) WHERE rank <= 2000
"""
