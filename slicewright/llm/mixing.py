"""Mix sources to target weights by whole blocks of words.

Each source's target is its share of the mix, limited to a number of repeats of
the source. The mix is counted out in blocks of equal size: Sainte-Laguë's
method gives the blocks to the sources with the highest quotients, and a
source's blocks to its shards in the same way. Within a shard the documents lie
in a seeded order, and the shard's quota is taken from the front, starting over
when a source is used more than once. So at most one document per shard is cut.

Everything is column expressions, aggregates and windows over one shard, which
holds a bounded number of documents however large its source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .tables import free_name, numbered, written

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SHARD_DOCS = 5_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``source_size`` and more; one row per source) with ``target``.

    The weights are dealt to the sources in code point order, null last, again
    and again. The targets add up to ``share`` of all sizes; none exceeds
    ``max_repeats`` times its source, and what a source can't take is shared by
    the others by their weights. There is a row per source, not per document, so
    the windows over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # A source is full once the common level reaches its limit per weight.
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)) + 1))
            .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select(*sizes.columns, "target"))


def apportion(parties: DataFrame, seats: str, claim: str, within: list[str], order: Column) -> DataFrame:
    """``parties`` with ``quota``: the integer ``seats`` of each group ``within``
    shared in proportion to ``claim``, to the highest of claim / 1, claim / 3,
    claim / 5 and so on; ties go by ``order``.

    With n seats for k parties, a result differs from the exact share by at most
    share * k / (2 n) + 1/2. The seats below that range are given at once and
    only the quotients inside it are ranked: about six rows per party, however
    many seats there are.
    """
    group = Window.partitionBy(*within)
    seat_count = F.greatest(F.col(seats), F.lit(1))
    share = F.when(F.sum(claim).over(group) > 0, F.col(seats) * F.col(claim) / F.sum(claim).over(group)).otherwise(0.0)
    ranked = (parties.withColumn("_share", share).withColumn("_parties", F.count(F.lit(1)).over(group))
              .withColumn("_range", F.col("_share") * F.col("_parties") / (2 * seat_count) + 1)
              .withColumn("_sure", F.greatest(F.floor(F.col("_share") - F.col("_range")), F.lit(0)).cast("long"))
              .withColumn("_last", F.ceil(F.col("_share") + F.col("_range")).cast("long"))
              .withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
              .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_last"))))
              .withColumn("_rank", F.row_number().over(group.orderBy((F.col(claim) / (2 * F.col("_seat") - 1)).desc(), order))))
    won = F.sum(((F.col("_rank") <= F.col("_left")) & (F.col(claim) > 0)).cast("long"))
    return (ranked.groupBy(*parties.columns, "_sure").agg(won.alias("_won"))
            .withColumn("quota", F.col("_sure") + F.col("_won")).drop("_sure", "_won"))


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7, block_words: int = BLOCK_WORDS, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken`` for every row of ``df``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: the whole document ``taken div size`` times and then its first
    ``taken % size`` words. A null text has size 0 and gives nothing; null
    sources form one source; repeated rows are documents of their own; an empty
    table gives no rows. The same rows and seed give the same mix.
    """
    text = F.col(text_col).cast("string")
    docs = written(df.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), text, F.lit(seed)).alias("place")), "document-sizes")

    found = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.ceil(F.count(F.lit(1)) / shard_docs).cast("long").alias("shards"))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = written(apportion(source_targets(found).withColumn("blocks", blocks), "blocks", "target", [],
                                F.col("source").asc_nulls_last())
                      .select(F.col("source").alias("of"), "source_size", "target", "shards", F.col("quota").alias("source_blocks")),
                      "source-quotas")

    shard = F.pmod("place", "shards").alias("shard")
    placed = docs.join(sources, F.col("source").eqNullSafe(F.col("of")))
    sizes = placed.groupBy("source", shard, "source_blocks").agg(F.sum("size").alias("shard_size"))
    quotas = written(apportion(sizes, "source_blocks", "shard_size", ["source"], F.col("shard"))
                     .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
                             (F.col("quota") * block_words).alias("quota_words")), "shard-quotas")

    earlier = (Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    turns = [F.greatest(F.least(F.col("quota_words") - turn * F.col("shard_size") - F.col("start"), F.col("size")), F.lit(0))
             for turn in range(MAX_REPEATS)]
    return (placed.select("*", shard).withColumn("start", start)
            .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
            .select("doc_id", "size", "source_size", "target", sum(turns[1:], turns[0]).cast("long").alias("taken")))


def mixed_documents(df: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: rows with the columns of ``df``, a document as often as it
    is taken, and one with only its first words where a quota ends. Null and empty
    texts aren't taken; columns may have any names."""
    rows, row = numbered(df)
    taken = mix_sources(rows, id_col=row, text_col=text_col, **options).where("taken > 0")
    whole = F.array_repeat("size", F.floor(F.col("taken") / F.col("size")).cast("int"))
    rest = F.col("taken") % F.col("size")
    parts = F.explode(F.concat(whole, F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>"))))
    part = free_name(rows, "part")
    taken = taken.select(F.col("doc_id").alias(row), "size", parts.alias("words")).select(row, F.struct("size", "words").alias(part))
    size, words = F.col(f"{part}.size"), F.col(f"{part}.words")
    first = F.slice(F.regexp_extract_all(text_col, F.lit(SPACED_WORD), F.lit(0)), F.lit(1), words.cast("int"))
    text = F.when(words < size, F.array_join(first, "")).otherwise(F.col(text_col))
    return rows.join(taken, row).withColumn(text_col, text).select(*df.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the production mix takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
