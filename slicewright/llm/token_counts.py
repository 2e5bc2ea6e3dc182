"""Count the word pieces of a text without building them.

A word, with the space before it, is divided from the left into the longest
pieces of the vocabulary. The vocabulary is a trie with failure links: where a
match can't go on, the link leads to the place in the trie that the rest of the
word has reached, and each node knows how many pieces are finished by following
its link. So every byte is read once, however long the word is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .packing import read_ranks

MEMO_WORDS = 300_000
MEMO_CHARS = 40  # longer words are rare and counted anew
_AUTOMATA: dict = {}


class PieceCounter(dict):
    """Word to number of pieces; the counts of recent short words are remembered."""

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self._next: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    ends[len(self._next)] = False
                    self._next.append({})
                node = self._next[node][byte]
            ends[node] = True
        self._link: list[int | None] = [None] * len(self._next)
        self._popped = [0] * len(self._next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self._next[parent].items():
                    below.append(node)
                    if ends[node]:
                        self._link[node], self._popped[node] = 0, 1
                        continue
                    at, popped = self._link[parent], self._popped[parent]
                    while at is not None and byte not in self._next[at]:
                        popped += self._popped[at]
                        at = self._link[at]
                    if at is not None:
                        self._link[node], self._popped[node] = self._next[at][byte], popped
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; one if the vocabulary can't make it up."""
        node, pieces = 0, 0
        for byte in word:
            while byte not in self._next[node]:
                pieces += self._popped[node]
                node = self._link[node]
                if node is None:
                    return 1
            node = self._next[node][byte]
        while node:
            pieces += self._popped[node]
            node = self._link[node]
            if node is None:
                return 1
        return pieces

    def __missing__(self, word: str) -> int:
        n = self.count(b" " + word.encode("utf-8", "surrogatepass"))
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = n
        return n


def piece_counter(ranks: bytes) -> PieceCounter:
    """The counter for a rank file's vocabulary; one per process."""
    key = hash(ranks)
    if key not in _AUTOMATA:
        _AUTOMATA[key] = PieceCounter(base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line)
    return _AUTOMATA[key]


def count_pieces(df: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` for every row of ``df``.

    Words are divided by white space. A null or empty text has none; repeated
    rows each get a row; an empty table gives none. Other columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary file: under a megabyte

    @F.pandas_udf("n_words long, n_pieces long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        pieces = piece_counter(shared.value)
        found = []
        for text in texts:
            words = (text or "").split()
            found.append((len(words), sum(map(pieces.__getitem__, words))))
        return pd.DataFrame(found, columns=["n_words", "n_pieces"])

    return (df.select(F.col(id_col).alias("doc_id"), counts(F.col(text_col).cast("string")).alias("n"))
            .select("doc_id", "n.n_words", "n.n_pieces"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(read_table(spark, tables_dir, "documents"), read_ranks())
