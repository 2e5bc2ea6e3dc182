"""Generated tables that refer to each other: sessions and their clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.draws import uniform_index
from ..functions.generators import DEFAULT_AS_OF, DEFAULT_SEED
from ..operators import dependence, sinks
from ..operators.generate import ROW, SLICE, expand_slices, fill_spec, unique_value
from ..session import read_table, scratch_path
from ..sources.specs import ColumnSpec, load_spec, spec_schema
from ..sources.vocabulary import Vocabulary

SLICES = [str(s) for s in range(25)]


def clicks_per_session(clicks: DataFrame) -> DataFrame:
    """How many sessions have each number of different events."""
    sessions = clicks.groupBy("session_id").agg(F.count_distinct("event_id").alias("clicks"))
    return sessions.groupBy("clicks").agg(F.count(F.lit(1)).alias("sessions"))


def write_linked_tables(spark: SparkSession, sizes: DataFrame, session_spec: list[ColumnSpec], click_spec: list[ColumnSpec],
                        vocab: Vocabulary, target: str, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF,
                        slices: list[str] = SLICES, key: str = "session_key", count_col: str = "clicks") -> None:
    """Write ``<target>/sessions`` and ``<target>/clicks``.

    ``sizes`` says how many sessions have how many clicks (``sessions``,
    ``clicks``). Sessions are numbered, and a session's key and slice are functions
    of its number. A click works out the number of its session, so both tables are
    made without a join, and the clicks of one large session are made by many tasks.
    """
    path = scratch_path(spark, "session-sizes")
    # One row per number of clicks.
    before = Window.orderBy("clicks").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select(
        F.col("clicks").alias("n"), F.col("clicks").cast("string").alias(SLICE), F.col("sessions"),
        F.coalesce(F.sum("sessions").over(before), F.lit(0)).alias("sessions_before"),
        F.coalesce(F.sum(F.col("sessions") * F.col("clicks")).over(before), F.lit(0)).alias("clicks_before"),
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    key_column = next(c for c in session_spec if c.name == key)

    def slice_of(session: Column) -> Column:
        place = uniform_index(seed, f"{key}#slice", F.lit(""), session, len(slices))
        return F.element_at(F.array(*[F.lit(s) for s in slices]), (place + 1).cast("int"))

    def placed(rows_per_size: Column) -> DataFrame:
        plan = sizes.select(F.col(SLICE).alias("slice_id"), rows_per_size.alias("row_count"))
        return expand_slices(plan).join(sizes, SLICE)

    session = F.col("sessions_before") + F.col(ROW)
    base = placed(F.col("sessions")).select(slice_of(session).alias(SLICE), session.alias(ROW), F.col("n").alias("_sw_clicks"))
    rows = fill_spec(base, session_spec, vocab, seed, as_of, number=F.col(ROW), keep=("_sw_clicks",))
    rows = rows.withColumn(count_col, F.col("_sw_clicks").cast(rows.schema[count_col].dataType)).drop("_sw_clicks")
    rows.write.mode("errorifexists").parquet(f"{target}/sessions")

    session = F.col("sessions_before") + F.expr(f"{ROW} DIV n")
    base = placed(F.col("sessions") * F.col("n")).select(
        slice_of(session).alias(SLICE), (F.col("clicks_before") + F.col(ROW)).alias(ROW), unique_value(key_column, seed, session).alias("_sw_key"))
    rows = fill_spec(base, click_spec, vocab, seed, as_of, keep=("_sw_key",))
    rows.select(*[c.name for c in click_spec], F.col("_sw_key").alias(key)).write.mode("errorifexists").parquet(f"{target}/clicks")


def generate_linked_tables(spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = DEFAULT_SEED,
                           as_of=DEFAULT_AS_OF, slices: list[str] = SLICES) -> DataFrame:
    """Generate as many sessions as the real clicks have, of the same sizes, and their
    clicks. Reports from the written tables, per number of clicks, the sessions,
    their different keys and the clicks that refer to them."""
    specs = read_table(spark, tables_dir, "column_specs")
    session_spec, click_spec = load_spec(specs, "session_facts"), load_spec(specs, "property_views")
    vocab = Vocabulary.from_table(read_table(spark, tables_dir, "vocab_words"))
    target = target or scratch_path(spark, "linked")
    sizes = clicks_per_session(read_table(spark, tables_dir, "webclick_events"))
    write_linked_tables(spark, sizes, session_spec, click_spec, vocab, target, seed, as_of, slices)
    sessions = sinks.read_with_schema(spark, f"{target}/sessions", spec_schema(session_spec))
    found = spark.read.parquet(f"{target}/clicks").groupBy("session_key").agg(F.count(F.lit(1)).alias("found"))
    return sessions.join(found, "session_key", "left").groupBy("clicks").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("session_key").alias("session_keys"),
        F.coalesce(F.sum("found"), F.lit(0)).alias("click_rows"))


LINKED_TABLES_SQL = """
WITH s AS (SELECT session_id, count(DISTINCT event_id) AS clicks FROM webclick_events GROUP BY session_id)
SELECT clicks, count(*) AS sessions, count(*) AS session_keys, (clicks * count(*))::BIGINT AS click_rows FROM s GROUP BY clicks
"""


def linked_click_columns(clicks: DataFrame, properties: DataFrame) -> DataFrame:
    """The columns of clicks and their properties that may depend on each other."""
    clicks = clicks.select("core_action", F.col("device.os").alias("device_os"), "is_logged_in", "mobile_device_locale",
                           F.lower("property_id").alias("property_id"), F.col("user_id").isNotNull().alias("signed_in"))
    return clicks.join(properties.select("property_id", "property_family", "property_name"), "property_id", "left")


def generate_dependent_columns(spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Learn the links between the columns of real clicks and write as many new rows
    that keep them. Reports each link's strength and how far the written rows are from
    the real ones, as the share of rows whose pair of values would have to change."""
    source = linked_click_columns(read_table(spark, tables_dir, "webclick_events"), read_table(spark, tables_dir, "properties"))
    path = scratch_path(spark, "pair-counts")
    dependence.pair_counts(source, dependence.all_pairs(source.columns)).write.parquet(path)
    counts = spark.read.parquet(path)
    tree = dependence.strongest_tree(counts)
    if not tree:
        return spark.createDataFrame([], "column_a string, column_b string, mutual_information double, distance double")
    target = target or scratch_path(spark, "dependent")
    dependence.generate_dependent(spark, source, counts, tree, source.count(), seed).write.mode("errorifexists").parquet(target)
    generated = dependence.pair_counts(spark.read.parquet(target), [(a, b) for a, b, _ in tree])
    links = spark.createDataFrame(tree, "column_a string, column_b string, mutual_information double")
    distances = dependence.pair_distances(counts.join(F.broadcast(links), ["column_a", "column_b"], "left_semi"), generated)
    return links.join(distances, ["column_a", "column_b"])
