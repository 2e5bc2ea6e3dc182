"""Operators that return documents, on invented rows whose columns have the operators' own names."""

import os
import random

import numpy as np
import pytest

from slicewright.llm import mixing, near_duplicates, packing, quality
from slicewright.llm.tables import numbered

NAMES = "row_number string, file_path string, part string, _row long, _size long, _words string, Size long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(60)) for _ in range(12)]
    texts += [texts[3], "short", "", None, "again and " * 60]
    return [(i, t, "en", "s", "r", "f", "p", i, 8, "w", 9) for i, t in enumerate(texts)] + [(3, texts[3], "en", "s", "r", "f", "p", 3, 8, "w", 9)]


@pytest.fixture(scope="module", params=["files", "rows"])
def docs(request, spark, rows, tmp_path_factory):
    df = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {NAMES}").repartition(3)
    if request.param == "rows":
        return df
    path = str(tmp_path_factory.mktemp("docs") / "t")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_every_row_gets_a_number_of_its_own(docs, rows):
    found, row = numbered(docs)
    assert found.columns == [*docs.columns, row] and found.select(row).distinct().count() == found.count() == len(rows)


def test_stages_keep_all_columns_unchanged(docs, rows):
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns
    good = {r[0] for r in rows if r[1] and len(set(r[1].split())) > 20}
    assert {r.doc_id for r in kept.collect()} == good and kept.exceptAll(docs).isEmpty()
    single = near_duplicates.one_of_each_class(docs)
    assert single.columns == docs.columns and single.exceptAll(docs).isEmpty()
    # The copy and the repeated row go, and of the empty and null text one stays.
    assert single.count() == len(rows) - 3 and single.select("text").distinct().count() == single.count()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    whole = {r[0]: r for r in rows}
    for r in mixed.collect():
        assert whole[r.doc_id][1].startswith(r.text) and tuple(r)[2:] == whole[r.doc_id][2:]


def test_long_white_space_has_the_ids_of_tokenizers():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.load_encoder(packing.read_ranks(), packing.read_added_tokens())
    n = 2_000_000
    for text in (" " * n + "\t" * n, "a" + "\n" * n + " b", "x" + "\t" * 20_000 + "<|endoftext|>" + "　" * 20_000 + "1", " " * 9_999 + "."):
        ids = np.frombuffer(b"".join(packing.token_ids(encoder, text)), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
