import pytest

from oracle import assert_same
from slicewright.plans import text as Q


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_word_count_matches_sql(spark, data_root, workdir, tables_name):
    tables = f"{data_root}/{tables_name}"
    assert_same(Q.word_count(spark, tables, target=f"{workdir}/wc"), tables, Q.WORD_COUNT_SQL)


def test_word_count_drop_empty(spark, tables, workdir):
    assert_same(Q.word_count_drop_empty(spark, tables, target=f"{workdir}/wc"), tables, Q.WORD_COUNT_DROP_EMPTY_SQL)


def test_word_count_replaces_target(spark, tables, workdir):
    first = Q.word_count(spark, tables, target=f"{workdir}/wc").count()
    assert Q.word_count(spark, tables, target=f"{workdir}/wc").count() == first


def test_tokenize_matches_sql(spark, tables):
    assert_same(Q.tokenize_lines(spark, tables), tables, Q.TOKENIZE_SQL)


def test_top_words_matches_sql(spark, tables):
    df = Q.top_words(spark, tables)
    assert_same(df, tables, Q.TOP_WORDS_SQL)
    totals = [r.total for r in df.collect()]
    assert totals == sorted(totals, reverse=True)


def test_tokens_keep_empty_and_tabs(spark):
    from slicewright.operators.text import tokenize, word_count
    # Made-up lines with double spaces, a tab, a trailing carriage return and a null.
    lines = spark.createDataFrame(
        [(1, 1, "a  b"), (1, 2, ""), (1, 3, "x\ty\r"), (1, 4, None), (1, 5, "a\r\r")], "file_id long, line_no long, line string")
    toks = sorted((r.line_no, r.pos, r.token) for r in tokenize(lines).collect())
    assert toks == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (3, 0, "x\ty"), (5, 0, "a\r")]
    counts = {r.keyword: r.total for r in word_count(lines).collect()}
    assert counts == {"a": 1, "": 2, "b": 1, "x\ty": 1, "a\r": 1}


def test_read_lines_matches_sql(spark, data_root, workdir):
    from pyspark.sql import functions as F
    tables = f"{data_root}/odd"
    lines = spark.read.parquet(f"{tables}/text_lines.parquet").where(F.col("line").isNotNull())
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
          .select("file_id", F.col("line").alias("value"))
          .write.partitionBy("file_id").option("lineSep", "\n").text(f"{workdir}/files"))
    assert_same(Q.read_lines(spark, f"{workdir}/files"), tables, Q.SCAN_TEXT_SQL)
