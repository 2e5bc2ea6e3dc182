"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept. Its result is written and read again, so a lost executor costs
the tasks it was running and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewright.llm import mixing, near_duplicates, packing, quality, toxicity
from slicewright.llm.tables import written
from slicewright.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.harmless_documents(docs, toxicity.document_lexicon(spark, tables_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.read_ranks(), packing.read_added_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
