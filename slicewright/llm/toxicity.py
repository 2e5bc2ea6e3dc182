"""Score texts for toxicity with a weighted lexicon of word beginnings.

Texts are folded first, so that look-alike letters, digits put for letters and
capitals don't hide a word. One Aho-Corasick pass then finds every lexicon entry
that starts a word. Of the entries that start at the same word the longest
counts, which is how exceptions work: a longer word or phrase of weight 0 takes
back a shorter entry. The summed weights are divided by the number of words and
turned into a probability.

The lexicon is learned from labelled documents: word beginnings that are much
more frequent in toxic than in other documents, and longer ones that aren't.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .tables import written

# Letters of other scripts that look like Latin ones, and signs put for letters.
# "1", "l", "i" and "|" stand for each other, so all of them become "i".
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "к": "k", "м": "m", "т": "t", "н": "h",
    "в": "b", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "τ": "t", "ι": "i",
    "κ": "k", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}
# Harmless phrases that begin with an insult.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "idiot proof")

TOXIC = 0.7
MAX_TRAINING_DOCS = 18_000  # labelled documents that the lexicon and its calibration are fitted on
MAX_TERMS = 5_000
STEM_LENGTHS = range(3, 13)
MIN_TOXIC_DOCS = 3
MIN_WEIGHT = 2.0
_STATS_SCHEMA = "stem string, toxic_docs long, toxic_uses long, clean_uses long, toxic_words long, clean_words long"


class _Folds(dict):
    """Code point to folded code point, worked out once for each. Accents and
    invisible characters are left out, so that neither hides a word."""

    def __missing__(self, code: int) -> int | None:
        c = chr(code)
        if 0x300 <= code <= 0x36F or unicodedata.category(c) == "Cf":
            self[code] = None
            return None
        self[code] = out = ord(LOOK_ALIKES.get(c, c if c.isalnum() or unicodedata.combining(c) else " "))
        return out


_FOLDS = _Folds()


def folded_words(text: str | None) -> list[str]:
    """The words of a text in the form in which the lexicon has them."""
    text = (text or "").lower()
    if text.isascii():
        return text.translate(_FOLDS).split()
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKD", text).translate(_FOLDS)).split()


@dataclass
class Lexicon:
    """Weights of word beginnings and phrases, and the line that turns the
    logarithm of weight per word into log-odds of toxicity."""

    terms: dict[str, float] = field(default_factory=dict)
    slope: float = 3.5
    intercept: float = 8.8  # even odds at one strong insult in about 90 words

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {"terms": self.terms, "slope": self.slope, "intercept": self.intercept}

    def __setstate__(self, state):
        self.__init__(**state)

    def weight_per_word(self, text: str | None) -> float:
        words = folded_words(text)
        if not words or not self.terms:
            return 0.0
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                self._automaton.add_word(f" {term}", (len(term), weight))
            self._automaton.make_automaton()
        found = {}
        for end, (length, weight) in self._automaton.iter(" " + " ".join(words)):
            found[end - length] = weight  # a longer entry from the same start ends later and replaces it
        return sum(found.values()) / len(words)

    def probability(self, weight_per_word):
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * _log(weight_per_word), -30, 30)))


def _log(weight_per_word):
    return np.log(np.asarray(weight_per_word, dtype=float) + 1e-3)


def _stem_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Uses of word beginnings in toxic and other documents; one document counts for at most five uses."""
    docs, uses, words = Counter(), (Counter(), Counter()), [0, 0]
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts = Counter(folded_words(text))
            words[toxic] += sum(counts.values())
            stems = Counter()
            for word, n in counts.items():
                for length in STEM_LENGTHS:
                    stems[word[:length]] += n
                    if length >= len(word):
                        break
            for stem, n in stems.items():
                uses[toxic][stem] += min(n, 5)
            if toxic:
                docs.update(stems.keys())
    stems = list(uses[0].keys() | uses[1].keys())
    for at in range(0, len(stems), 100_000):
        part = stems[at:at + 100_000]
        yield pd.DataFrame({"stem": part, "toxic_docs": [docs[s] for s in part],
                            "toxic_uses": [uses[1][s] for s in part], "clean_uses": [uses[0][s] for s in part],
                            "toxic_words": 0, "clean_words": 0})
    # The row without a stem carries the totals.
    yield pd.DataFrame({"stem": [None], "toxic_docs": 0, "toxic_uses": 0, "clean_uses": 0,
                        "toxic_words": words[1], "clean_words": words[0]})


def learn_lexicon(labelled: DataFrame, exceptions: Iterable[str] = EXCEPTIONS, max_terms: int = MAX_TERMS) -> Lexicon:
    """A lexicon from ``labelled``: columns ``key`` long, ``text``, ``toxic`` 0 or 1.

    Two thirds of the rows give the terms, the others the line from weight per
    word to probability. Rows without a label are left out. With too few rows to
    learn from, the lexicon is empty or keeps its default line.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1)).withColumn("calibrates", F.pmod(F.xxhash64("key", F.lit(3)), F.lit(3)) == 0)
    stats = written(
        rows.where("not calibrates").select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInPandas(_stem_counts, _STATS_SCHEMA)
        .groupBy("stem").agg(*(F.sum(c).alias(c) for c in
                               ("toxic_docs", "toxic_uses", "clean_uses", "toxic_words", "clean_words"))),
        "toxic-stems")
    totals = stats.where("stem is null").first()
    if not totals or not totals.toxic_words:
        return Lexicon()
    weight = (F.log((F.col("toxic_uses") + 0.1) / F.lit(totals.toxic_words + 1))
              - F.log((F.col("clean_uses") + 0.5) / F.lit(totals.clean_words + 1)))
    stats = stats.where("stem is not null").withColumn("weight", weight)
    strong = (stats.where((F.col("toxic_docs") >= MIN_TOXIC_DOCS) & (F.col("weight") >= MIN_WEIGHT))
              .orderBy(F.desc(F.col("weight") * F.col("toxic_docs")), "stem").limit(4 * max_terms).collect())
    # A beginning that nearly always goes on in the same way is replaced by the longer one.
    longer: Counter = Counter()
    for row in strong:
        longer[row.stem[:-1]] = max(longer[row.stem[:-1]], row.toxic_uses)
    terms: dict[str, float] = {}
    for row in sorted((r for r in strong if longer[r.stem] < 0.9 * r.toxic_uses), key=lambda r: len(r.stem)):
        shorter = max((terms[s] for k in range(len(row.stem)) if (s := row.stem[:k]) in terms), default=0.0)
        if row.weight > shorter + 0.7 and len(terms) < max_terms:
            terms[row.stem] = row.weight
    if terms:
        starts = F.transform(F.sequence(F.lit(STEM_LENGTHS[0]), F.greatest(F.length("stem") - 1, F.lit(STEM_LENGTHS[0]))),
                             lambda k: F.col("stem").substr(F.lit(1), k))
        harmless = (stats.where((F.col("weight") < 0) & (F.col("clean_uses") >= 5))
                    .where(F.arrays_overlap(starts, F.lit(list(terms)))).orderBy("weight", "stem").limit(max_terms))
        terms |= {r.stem: 0.0 for r in harmless.select("stem").collect() if r.stem not in terms}
        terms |= {" ".join(folded_words(e)): 0.0 for e in exceptions}
    lexicon = Lexicon(terms)

    def weigh(batches):
        for batch in batches:
            yield pd.DataFrame({"x": [lexicon.weight_per_word(t) for t in batch["text"]], "toxic": batch["toxic"]})

    seen = (rows.where("calibrates").select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInPandas(weigh, "x double, toxic int").toPandas())
    if seen["toxic"].nunique() == 2:
        lexicon.slope, lexicon.intercept = _logistic_line(_log(seen["x"]), seen["toxic"].to_numpy(float),
                                                          lexicon.slope, lexicon.intercept)
    return lexicon


def _logistic_line(x: np.ndarray, y: np.ndarray, slope: float, intercept: float) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one feature, held near
    the given line as long as there are few rows."""
    centre = -intercept / slope
    a = np.column_stack([x - centre, np.ones_like(x)])
    start = np.array([slope, 0.0])
    b, ridge = start.copy(), np.diag([1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (y - p) - ridge @ (b - start))
        b += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1] - b[0] * centre)


def toxicity(lexicon: Lexicon, text: Column) -> Column:
    """The toxicity of each text, 0 to 1; a null or empty one scores as one without any match."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(lexicon.probability([lexicon.weight_per_word(t) for t in texts]))

    return score(text.cast("string"))


def score_toxicity(df: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``df``. Repeated rows each get a
    row; an empty table gives none. Other columns are not read."""
    return df.select(F.col(id_col).alias("doc_id"), toxicity(lexicon, F.col(text_col)).alias("score"))


def harmless_documents(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text isn't toxic."""
    return df.where(toxicity(lexicon, F.col(text_col)) < TOXIC)


def held_out(id_col: str = "doc_id"):
    """Rows that no model may learn from: a fixed third by the id's CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Up to ``limit`` labelled documents outside the held-out third, at most a
    third of them toxic, chosen by a hash of their id. Exact copies count once, under the smallest id."""
    usable = labels.where(~held_out() & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("key"), "toxic").distinct()
    order = F.xxhash64("key", F.lit(1))
    chosen = (usable.where("toxic = 1").orderBy(order, "key").limit(limit // 3)
              .unionByName(usable.where("toxic = 0").orderBy(order, "key").limit(limit - limit // 3)))
    return (documents.select(F.col("doc_id").alias("key"), "text")
            .join(F.broadcast(chosen), "key")  # at most `limit` ids
            .groupBy(F.md5("text").alias("copy_of"), "toxic").agg(F.min("key").alias("key"), F.first("text").alias("text"))
            .drop("copy_of"))


def document_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return learn_lexicon(labelled_documents(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "labels")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision."""
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), document_lexicon(spark, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
