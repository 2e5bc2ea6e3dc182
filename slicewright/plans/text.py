"""Text jobs over ``text_lines``: word counts, tokens, top words and line scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import text as X
from ..operators.sinks import write_json
from ..session import read_table, scratch_path

WORD_COUNT_SCHEMA = T.StructType([T.StructField("keyword", T.StringType()), T.StructField("total", T.LongType())])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def save_word_count(counts: DataFrame, target: str) -> DataFrame:
    """Write counts as JSON lines, replacing the target, and read them back."""
    write_json(counts, target, mode="overwrite")
    return counts.sparkSession.read.schema(WORD_COUNT_SCHEMA).json(target)


def word_count(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Occurrences of every space-separated token, saved as JSON lines."""
    counts = X.word_count(_lines(spark, tables_dir))
    return save_word_count(counts, target or scratch_path(spark, "word-count"))


WORD_COUNT_SQL = r"""
SELECT token AS keyword, count(*)::BIGINT AS total
FROM (SELECT unnest(string_split(regexp_replace(line, '\r$', ''), ' ')) AS token FROM text_lines WHERE line IS NOT NULL)
GROUP BY token
"""


def word_count_drop_empty(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Word count without the empty tokens of blank lines and repeated spaces."""
    counts = X.word_count(_lines(spark, tables_dir), drop_empty=True)
    return save_word_count(counts, target or scratch_path(spark, "word-count"))


WORD_COUNT_DROP_EMPTY_SQL = f"SELECT * FROM ({WORD_COUNT_SQL}) WHERE keyword <> ''"


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token with its line and position."""
    return X.tokenize(_lines(spark, tables_dir))


TOKENIZE_SQL = r"""
SELECT file_id, line_no, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS token
FROM (SELECT file_id, line_no, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts
      FROM text_lines WHERE line IS NOT NULL)
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent words, case and edge punctuation ignored."""
    return X.top_words(_lines(spark, tables_dir), k)


TOP_WORDS_SQL = r"""
SELECT word, count(*)::BIGINT AS total FROM (
  SELECT lower(regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')) AS word
  FROM (SELECT unnest(regexp_split_to_array(line, '\s+')) AS w FROM text_lines WHERE line IS NOT NULL)
) WHERE word <> '' GROUP BY word ORDER BY total DESC, word ASC LIMIT 20
"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line; a carriage return before the newline is
    part of the line end and is dropped."""
    return spark.read.option("lineSep", "\n").text(path).select(X.strip_line_end(F.col("value")).alias("value"))


SCAN_TEXT_SQL = r"SELECT regexp_replace(line, '\r$', '') AS value FROM text_lines WHERE line IS NOT NULL"
