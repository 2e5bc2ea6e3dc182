"""Phrase mining, decontamination and hard negatives against brute force, on rows made up for the tests."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from slicewright.llm import collocations, decontamination, hard_negatives

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns whose names the operators also use for their results or inside.
CLASHING = "row string, found long, words string, score double, n long"


def invented(rng, n, letters="abcd"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 2))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [*(invented(rng, n) + ". " + invented(rng, n).upper() + "\n,\t" for n in (1, 5, 9, 40, 300, 2_000)),
            None, "", " \t\n", "É é ß 漢字 漢字 😀! x\x00y a-b a_b", "a a a a a a", "a a a a a a", "\u0085   b\x0bc\x0cd\re"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None)[i % 2], "r", i, "w", 0.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, {CLASHING}").repartition(3)


@pytest.mark.parametrize("sample_one_in", [1, 2, 10**9])
def test_phrases_are_counted_exactly_whatever_the_sample(docs, texts, sample_one_in, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    wanted = Counter()
    for i, text in enumerate(texts):
        lang = ("en", "und")[i % 2]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            wanted[lang, ""] += len(words)
            wanted.update((lang, " ".join(words[a:a + n])) for n in range(1, 5) for a in range(len(words) - n + 1))
    found = collocations.frequent_phrases(docs, least=4, sample_one_in=sample_one_in).collect()
    assert len({(r.lang, r.phrase) for r in found if r.phrase}) == len([r for r in found if r.phrase])
    assert {(r.lang, r.phrase): r.f for r in found if r.phrase} == {k: n for k, n in wanted.items() if k[1] and n >= 4}
    assert {r.lang: r.f for r in found if not r.phrase} == {k[0]: n for k, n in wanted.items() if not k[1]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_collocations_equal_their_sql(spark, data_root, name):
    tables = os.path.join(data_root, name)
    assert_same(collocations.document_collocations(spark, tables), tables, collocations.DOCUMENT_COLLOCATIONS_SQL)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


@pytest.fixture(scope="module")
def items(spark, texts):
    """Items cut from the documents, short, empty, repeated and without id."""
    long = plain_words(texts[5])
    rows = [(1, " ".join(long[50:75])), (1, " ".join(long[50:75])), (12, "; ".join(long[70:82]).upper()), (3, "漢字"), (4, ""), (5, None),
            (None, "a b"), (None, " ".join(long[300:310])), (7, "not in any document, whatever is searched for in them all")]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("bytes_per_pass", [1, 10**6])
def test_contamination_equals_brute_force(docs, texts, items, bytes_per_pass, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    wanted = {}
    for doc_id, text in enumerate(texts):
        words, hit, named = plain_words(text), set(), set()
        for item in items.collect():
            own = plain_words(item.text)
            n = min(10, len(own))
            for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} - {()}:
                for i in range(len(words) - n + 1):
                    if tuple(words[i:i + n]) == window:
                        hit.update(range(i, i + n))
                        named.add(item.item_id)
        wanted[doc_id] = (len(words), len(hit), sorted(str(i) for i in named - {None}))
    found = decontamination.contamination(docs, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == wanted
    assert all(r.contaminated == (r.n_hit > 0) and r.n_items == len(r["items"]) for r in found)
    kept = decontamination.decontaminated(docs, items, most_hit=0.4)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {i for i, (n, hit, _) in wanted.items() if hit <= 0.4 * n}
    for doc_id, row in rows.items():
        n, hit, _ = wanted[doc_id]
        assert len(plain_words(row.text)) == n - hit and (hit or row.text == texts[doc_id])
        assert (row.row, row.found, row.words) == ("r", doc_id, "w")


def test_contamination_equals_its_sql(spark, data_root):
    for name in ("sf0.001", "odd"):
        tables = os.path.join(data_root, name)
        found = decontamination.contaminated_documents(spark, tables).drop("items", "spans")
        assert_same(found, tables, decontamination.DOCUMENT_CONTAMINATION_SQL)


def test_searches_of_empty_tables(docs, items):
    none = docs.limit(0)
    assert collocations.collocations(none).collect() == []
    assert decontamination.contamination(none, items).collect() == []
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated OR n_items > 0").collect() == []


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 1, 2]), [rng.randint(-2, 3) / 256 for _ in range(4)], "s") for i in range(300)]
    rows += rows[40:60] + [(400, 1, [0.1], "other length"), (410, 2, [0.1], ""), (420, 1, [0.2], "")]
    odd = [(500, None, [0.0] * 4, ""), (501, 1, None, ""), (502, 1, [0.0, None, 0.0, 0.0], ""), (503, 1, [float("nan")] * 4, ""), (None, 1, [0.0] * 4, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>, score string").repartition(4)
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_BLOCK", 40)
    found = hard_negatives.hard_negatives(hard_negatives.whole_vectors(table), F.col("vec_id") % 10 == 0, k=3, positives=4)

    known = {r[0]: (r[1], [int(256 * x // 1) if len(r[2]) > 1 else int(256 * x) for x in r[2]]) for r in rows}
    wanted = set()
    for anchor in (i for i in known if i % 10 == 0):
        label, vector = known[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, (other, v) in known.items() if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2]][:4]:
            near = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:3]
            wanted.update((anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1))
    assert len(wanted) > 50
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert hard_negatives.hard_negatives(hard_negatives.whole_vectors(table.limit(0)), F.col("vec_id") % 10 == 0).collect() == []
