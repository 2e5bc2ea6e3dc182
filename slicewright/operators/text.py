"""Tokenizing and counting text lines.

Tokens are produced with ``split`` and ``explode`` in generated code and
counted with a partial-then-final aggregation, so frequent words are summed
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_line_end(line: Column) -> Column:
    """Drop one carriage return at the very end of a line."""
    return F.regexp_replace(line, "\\r\\z", "")


def space_tokens(line: Column) -> Column:
    """Split on every single space: k spaces give k+1 tokens, empty ones included."""
    return F.split(strip_line_end(line), " ", -1)


def tokenize(lines: DataFrame, line_col: str = "line", keys: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """One row per token: the line's keys, ``pos`` (0-based) and ``token``."""
    return lines.where(F.col(line_col).isNotNull()).select(
        *keys, F.posexplode(space_tokens(F.col(line_col))).alias("pos", "token")
    )


def word_count(lines: DataFrame, line_col: str = "line", drop_empty: bool = False) -> DataFrame:
    """``keyword, total``: occurrences of each space-separated token, compared byte for byte."""
    tokens = lines.where(F.col(line_col).isNotNull()).select(F.explode(space_tokens(F.col(line_col))).alias("keyword"))
    if drop_empty:
        tokens = tokens.where(F.col("keyword") != "")
    return tokens.groupBy("keyword").agg(F.count(F.lit(1)).alias("total"))


# Characters kept at a word's edges: Unicode letters and digits.
EDGE_JUNK = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def normalized_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Words split on runs of white space, edge punctuation stripped, lower-cased."""
    raw = lines.where(F.col(line_col).isNotNull()).select(F.explode(F.split(F.col(line_col), r"\s+")).alias("w"))
    words = raw.select(F.lower(F.regexp_replace("w", EDGE_JUNK, "")).alias("word"))
    return words.where(F.col("word") != "")


def top_words(lines: DataFrame, k: int = 20, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent normalized words; ties by word in code-point order."""
    return (
        normalized_words(lines, line_col)
        .groupBy("word").agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("word").asc())
        .limit(k)
    )
