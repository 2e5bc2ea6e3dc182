"""Reject documents whose text statistics don't fit their language and source.

A document fails outright when it has too few words or repeats itself too much.
The others are measured: each language and source gets a robust centre and
covariance of its statistics by the minimum covariance determinant, so that the
odd documents don't shape the measure that should find them, and a document is
rejected when its Mahalanobis distance is beyond any that its group explains.

Everything is column expressions and aggregates; a group of any size is only
ever summed up, never gathered. What is known of the groups is written before rows
are joined with it: Spark then sees how small it is and leaves the rows in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .tables import numbered, written

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_GROUP = 200  # smaller groups are pooled by language
SUBSET = 0.75  # share of a group that the determinant is minimised over
STEPS = 4
MIN_MEDIAN = 0.5  # squared; where half a group is copies, the others aren't measured by these alone
CUTOFF = 300.0  # squared distance, far beyond what texts of one kind reach

# Name, expression and the least scale at which a difference in it counts.
STATISTICS = {
    "log_words": ("ln(n_words)", 0.3),
    "log_word_length": ("ln(word_chars / n_words)", 0.05),
    "log_distinct_words": ("ln(n_distinct_words)", 0.3),
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeat_share": ("sqrt(n_repeat_words / n_words)", 0.15),
    "dup_lines": ("sqrt(n_dup_lines)", 0.5),
}
_P = len(STATISTICS)
_LOWER = [(i, j) for i in range(_P) for j in range(i + 1)]


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _pairs(hashes: Column, gap: int) -> Column:
    """A hash of each element and the one ``gap`` after it."""
    return _let(hashes, lambda h: F.zip_with(
        h, F.slice(h, F.lit(gap + 1), F.greatest(F.size(h) - gap, F.lit(0))), lambda a, b: F.xxhash64(a, b)))


def _covered_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` has a hash for each start."""
    placed = F.sort_array(F.zip_with(windows, F.sequence(F.lit(0), F.size(windows) - 1),
                                     lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    repeated = _let(placed, lambda s: F.flatten(F.zip_with(
        s, F.slice(s, F.lit(2), F.size(s)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))))
    starts = F.sort_array(F.array_distinct(repeated))
    steps = _let(starts, lambda s: F.zip_with(
        s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def _word_counts(words: Column) -> Column:
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def counted(h: Column) -> Column:
        windows = F.slice(_pairs(_pairs(_pairs(h, 1), 2), 4), F.lit(1), F.greatest(F.size(h) - (WINDOW_WORDS - 1), F.lit(0)))
        repeats = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w)).otherwise(0))
        return F.struct(F.size(h).cast("long").alias("n_words"), F.size(F.array_distinct(h)).cast("long").alias("n_distinct_words"),
                        repeats.cast("long").alias("n_repeat_words"))

    return _let(hashes, counted)


def text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with a struct column ``stats`` of counts over each whole text.

    Words are runs of characters other than ASCII white space. A null text
    counts as an empty one: all counts are 0.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    stats = _let(words, lambda w: F.struct(_word_counts(w).alias("w"), F.length(F.array_join(w, "")).cast("long").alias("word_chars")))
    return (df.withColumn("stats", F.struct(
        stats.alias("s"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))))


def _inverse(cov: Column) -> Column:
    """The inverse of a covariance matrix, by rows, and the log of its
    determinant last: the matrix is swept on each diagonal element in turn."""

    def swept(a: Column, k: Column) -> Column:
        pivot = F.greatest(a[k * _P + k], F.lit(1e-9))

        def element(at: Column) -> Column:
            i, j = F.floor(at / _P).cast("int"), at % _P
            return (F.when(at == _P * _P, a[at] + F.log(pivot))
                    .when((i == k) & (j == k), -1 / pivot)
                    .when((i == k) | (j == k), a[at] / pivot)
                    .otherwise(a[at] - a[i * _P + k] * a[k * _P + j] / pivot))

        return F.transform(F.sequence(F.lit(0), F.lit(_P * _P)), element)

    negative = F.aggregate(F.sequence(F.lit(0), F.lit(_P - 1)), F.concat(cov, F.array(F.lit(0.0))), swept)
    return F.transform(negative, lambda v, at: F.when(at == _P * _P, v).otherwise(-v))


def _distance(z: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance."""
    off = [z[i] - centre[i] for i in range(_P)]
    return sum((inverse[i * _P + j] * off[i] * off[j] * (1 if i == j else 2) for i, j in _LOWER), F.lit(0.0))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group and start. The small diagonal
    keeps statistics that hardly vary from making every difference infinite."""
    z = F.col("z")
    means = rows.groupBy("fitted_on", "start").agg(
        F.array(*(F.avg(z[i]) for i in range(_P))).alias("centre"),
        F.array(*(F.avg(z[i] * z[j]) for i, j in _LOWER)).alias("products"))
    at = {ij: k for k, ij in enumerate(_LOWER)}
    cov = F.array(*(F.col("products")[at[max(i, j), min(i, j)]] - F.col("centre")[i] * F.col("centre")[j]
                    + (0.25 if i == j else 0.0) for i in range(_P) for j in range(_P)))
    return written(means.select("fitted_on", "start", "centre", cov.alias("cov"))
                   .select("fitted_on", "start", "centre", _inverse(F.col("cov")).alias("inverse")), "covariances")


def _pooled(measured: DataFrame) -> DataFrame:
    """Which rows each group is fitted on: its own, or for a small group those of all
    small groups of its language. What is too small even so is pooled over all languages."""
    sizes = measured.where("not base_failed").groupBy("group", "lang").count()
    own = F.col("count") >= MIN_GROUP
    pool = F.sum(F.when(~own, F.col("count"))).over(Window.partitionBy("lang"))
    fitted_on = (F.when(own, F.concat(F.lit("own "), "group")).when(pool >= MIN_GROUP, F.concat(F.lit("pool "), F.to_json(F.struct("lang"))))
                 .otherwise("rest"))
    return written(sizes.select("group", fitted_on.alias("fitted_on")), "quality-groups")


def judge_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """Counts and verdict for every row of ``df``: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``distance`` and ``kept``.

    Null and empty texts have no words and fail the base rule. Null languages and
    sources form groups of their own. Every document that passes the base rule has a
    distance; the others have none. Repeated rows each get a row; an empty table
    gives none.
    """
    share = lambda c: F.col(f"stats.{c}")
    base = text_statistics(df.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
        F.col(source_col).cast("string").alias("source")))
    measured = base.select(
        "doc_id", "lang", F.to_json(F.struct("lang", "source")).alias("group"),
        share("s.w.n_words").alias("n_words"), share("s.word_chars").alias("word_chars"), share("n_symbols").alias("n_symbols"),
        share("n_dup_lines").alias("n_dup_lines"), share("s.w.n_repeat_words").alias("n_repeat_words"),
        share("s.w.n_distinct_words").alias("n_distinct_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = written(measured.withColumn("base_failed", failed).withColumn(
        "x", F.when(~failed, F.array(*(F.expr(e) for e, _ in STATISTICS.values())))), "text-statistics")

    grouped = measured.join(_pooled(measured), "group", "left")
    rows = grouped.where("fitted_on is not null and x is not null")
    spread = rows.groupBy("fitted_on").agg(*(
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_P)))
    spread = written(spread.select(
        "fitted_on", F.array(*(F.col(f"q{i}")[1] for i in range(_P))).alias("median"),
        F.array(*(F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(least))
                  for i, (_, least) in enumerate(STATISTICS.values()))).alias("scale")), "spreads")
    grouped = written(grouped.join(spread, "fitted_on", "left").withColumn(
        "z", F.when(F.col("median").isNotNull() & F.col("x").isNotNull(),
                    F.array(*((F.col("x")[i] - F.col("median")[i]) / F.col("scale")[i] for i in range(_P)))))
        .drop("x", "median", "scale", "lang", "group", "n_distinct_words"), "standardised")

    best = _smallest_determinant(grouped.where("z is not null").select("fitted_on", "z"))
    distance = _distance(F.col("z"), F.col("centre"), F.col("inverse")) * F.col("stretch")
    return (grouped.join(best, "fitted_on", "left").withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cutoff))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "distance", "kept"))


def _smallest_determinant(rows: DataFrame) -> DataFrame:
    """Per group: centre, inverse covariance, and the stretch that gives distances
    their usual median. Two starts, the rows nearest to the medians and all rows,
    are concentrated step by step on the rows nearest to their last estimate; the
    one that ends with the smaller determinant counts."""
    norm = sum((F.pow(F.col("z")[i], F.lit(2.0)) for i in range(_P)), F.lit(0.0))
    both = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    near = written(rows.groupBy("fitted_on").agg(F.percentile_approx(norm, SUBSET, 1000).alias("limit")), "limits")
    estimates = _estimates(both.join(near, "fitted_on").where((F.col("start") == 1) | (norm <= F.col("limit"))))
    distance = _distance(F.col("z"), F.col("centre"), F.col("inverse"))
    for _ in range(STEPS):
        measured = both.join(estimates, ["fitted_on", "start"]).select("fitted_on", "start", "z", distance.alias("d"))
        limits = written(measured.groupBy("fitted_on", "start").agg(F.percentile_approx("d", SUBSET, 1000).alias("limit")), "limits")
        estimates = _estimates(measured.join(limits, ["fitted_on", "start"]).where("d <= limit"))
    best = estimates.groupBy("fitted_on").agg(
        F.min_by(F.struct("centre", "inverse"), F.struct(F.element_at("inverse", -1), "start")).alias("e")).select("fitted_on", "e.*")
    median = F.greatest(F.percentile_approx(distance, 0.5, 1000), F.lit(MIN_MEDIAN))
    usual = _P * (1 - 2 / (9 * _P)) ** 3  # median of the chi-squared distribution
    stretch = rows.join(best, "fitted_on").groupBy("fitted_on").agg((F.lit(usual) / median).alias("stretch"))
    return written(best.join(stretch, "fitted_on"), "robust-estimates")


def kept_documents(df: DataFrame, **options) -> DataFrame:
    """The rows of ``df`` that are kept, with all their columns, whatever these are
    called. Repeated rows are judged alike, and a null or empty text isn't kept."""
    rows, row = numbered(df)
    kept = judge_quality(rows, id_col=row, **options).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias(row)), row, "left_semi").select(*df.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    return judge_quality(read_table(spark, tables_dir, "documents")).drop("distance")
