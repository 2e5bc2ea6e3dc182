"""Text operators against brute-force versions on small rows made up for the tests."""

import base64
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from slicewright.llm import darts, language_models, licenses, mixing, near_duplicates, nearest, packing, quality, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, start long, score double"


def words(rng, n, letters="abcdefg"):
    return ["".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented documents: near copies, exact copies, repeats, null, empty and long ones."""
    rng = random.Random(5)
    out = [" ".join(words(rng, n)) for n in (3, 7, 8, 30, 60, 90, 200, 400)]
    for base in out[4:8]:
        changed = base.split()
        changed[11] = "CHANGED"
        out += [" ".join(changed), base, " ".join(changed[: len(changed) // 2])]
    line = " ".join(words(rng, 12))
    out += [f"{line}\nnew\n{line}\n \n", "x " * 50, None, "", " \n\t", "a$b #c | <d>", "é ß x 漢字 😀 y", " ".join(words(rng, 20_000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("s1", None)[i % 2], len(t or ""), 1, 2, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_once(docs, texts, empty):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, packing.read_ranks(), packing.read_added_tokens(), sequence_tokens=64, open_windows=3).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(p.ids)
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p.doc_tokens == len(ids) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 64
    assert packing.pack_documents(empty, packing.read_ranks(), packing.read_added_tokens()).count() == 0


def test_packing_keeps_added_tokens_whole(spark):
    rows = spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string")
    piece = packing.pack_documents(rows, packing.read_ranks(), packing.read_added_tokens()).first()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [50256, packing.END_ID]


def test_open_windows_fill_the_fullest_that_has_room():
    windows = packing.OpenWindows(10, 2)
    assert windows.place(6, "a") is None and windows.place(7, "b") is None
    assert windows.place(3, "c") == ["b", "c"]
    assert windows.place(8, "d") is None
    assert windows.place(9, "e") == ["d"]
    assert sorted(windows.drain()) == [["a"], ["e"]]


def test_quality_counts(docs, texts, empty):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for k in range(len(found) - 7):
            windows[tuple(found[k:k + 8])].append(k)
        covered = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
    assert quality.judge_quality(empty).count() == 0


def test_quality_rejects_an_outlier(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 80)), "en", "s") for i in range(400)] + [(999, "| " + " | ".join(words(rng, 80)), "en", "s")]
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not got.pop(999) and all(got.values())


def plain_distances(texts):
    """Robust distances of texts without repeated words or lines, by the textbook steps."""
    def at(share, values):
        return np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]

    bags = [t.split() for t in texts]
    x = np.array([[np.log(len(b)), np.log(len("".join(b)) / len(b)), np.log(len(set(b))), np.sqrt(t.count("|") / len("".join(b))), 0, 0]
                  for t, b in zip(texts, bags)])
    z = (x - at(0.5, x)) / np.maximum((at(0.75, x) - at(0.25, x)) / 1.349, [least for _, least in quality.STATISTICS.values()])
    norm = (z ** 2).sum(axis=1)
    ends = []
    for subset in (z[norm <= at(quality.SUBSET, norm)], z):
        for step in range(quality.STEPS + 1):
            centre, cov = subset.mean(axis=0), np.cov(subset.T, bias=True) + 0.25 * np.eye(6)
            d = np.einsum("ni,ij,nj->n", z - centre, np.linalg.inv(cov), z - centre)
            subset = z[d <= at(quality.SUBSET, d)]
        ends.append((np.linalg.slogdet(cov)[1], d))
    d = min(ends, key=lambda e: e[0])[1]
    return d * 6 * (1 - 2 / 54) ** 3 / max(at(0.5, d), quality.MIN_MEDIAN)


def test_quality_measures_every_document(spark):
    rng = random.Random(5)
    sizes = {("en", "s"): 260, ("de", None): 30, (None, "t"): 12}
    rows = []
    for (lang, source), n in sizes.items():
        for _ in range(n):
            text = " ".join(words(rng, rng.randint(40, 300))) + " |" * rng.choice([0, 0, 0, 1, 3])
            rows.append((len(rows), text, lang, source))
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    got = {r.doc_id: r for r in found.collect()}
    texts = [r[1] for r in rows]
    want = np.concatenate([plain_distances(texts[:260]), plain_distances(texts[260:])])
    assert not any(r.base_failed or r.n_repeat_words for r in got.values())
    assert np.allclose([got[i].distance for i in range(len(rows))], want)
    assert [got[i].kept for i in range(len(rows))] == list(want <= quality.CUTOFF)
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()


def test_inverse_matches_numpy(spark):
    a = np.random.default_rng(3).normal(size=(6, 9))
    cov = a @ a.T
    got = spark.range(1).select(quality._inverse(F.array(*map(F.lit, cov.ravel().tolist())))).first()[0]
    assert np.allclose(np.reshape(got[:-1], (6, 6)), np.linalg.inv(cov))
    assert np.isclose(got[-1], np.log(np.linalg.det(cov)))


def brute_classes(texts, least=0.8):
    bags = []
    for t in texts:
        w = (t or "").lower().split()
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter())
    name = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = sum((bags[i] | bags[j]).values())
            if (texts[i] or "") == (texts[j] or "") or both and sum((bags[i] & bags[j]).values()) >= least * both:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if x == old else x for x in name]
    return name


def test_near_duplicates(docs, texts, empty):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect() if r.doc_id is not None}
    assert [got[i] for i in range(len(texts))] == brute_classes(texts)
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(brute_classes(texts))) + 1


def test_near_duplicates_in_a_large_mixed_group(spark):
    """Invented variants of one text, some just alike enough and some just not."""
    rng = random.Random(8)
    base = [f"word{i}" for i in range(120)]
    variants = []
    for n in range(60):
        changed = list(base)
        for at in rng.sample(range(120), 2 if n % 6 else 1):
            changed[at] = f"new{n}"
        variants.append(" ".join(changed))
    rows = spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    expected = brute_classes(variants)
    assert 1 < len(set(expected)) < 60
    assert [got[i] for i in range(60)] == expected


def test_similar_pairs_in_a_large_family_of_less_similar_texts(spark):
    """Invented pages on one template: 0.75 alike, but for pairs that share a little more and are 0.81 alike."""
    template = " ".join(f"word{i}" for i in range(124))
    pages = []
    for n in range(2000):
        pair = n // 2 if n < 400 else n
        pages.append((n, " ".join([template, *(f"both{pair}x{i}" for i in range(5)), *(f"own{n}x{i}" for i in range(15))])))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {n: n - n % 2 if n < 400 else n for n in range(2000)}


def test_mix(spark, docs, texts, empty):
    for table in (docs, docs.unionByName(docs)):
        mixed = mixing.mix_sources(table, block_words=8, shard_docs=10).collect()
        assert len(mixed) == table.count()
        assert all(0 <= r.taken <= 2 * r.size for r in mixed)
        taken, targets = Counter(), {}
        for r in mixed:
            taken[r.source_size] += r.taken
            targets[r.source_size] = r.target
        assert all(abs(taken[s] - targets[s]) <= 8 * 10 for s in targets)
    rows = mixing.mixed_documents(docs, block_words=8)
    assert rows.columns == docs.columns
    total = sum(r.taken for r in mixing.mix_sources(docs, block_words=8).collect())
    assert rows.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == total
    assert mixing.mix_sources(empty).count() == 0


def test_apportionment_gives_highest_quotients(spark):
    rng = random.Random(2)
    for seats in (1, 7, 100, 9_999):
        claims = [rng.choice([0, 1, 5, 40, 1000]) * rng.random() for _ in range(12)] + [3.0]
        rows = spark.createDataFrame([(i, c, seats, 0) for i, c in enumerate(claims)], "i long, claim double, seats long, g long")
        got = {r.i: r.quota for r in mixing.apportion(rows, "seats", "claim", ["g"], F.col("i")).collect()}
        want = Counter()
        for _ in range(seats):
            want[max(range(13), key=lambda i: (claims[i] / (2 * want[i] + 1), -i))] += 1
        assert all(got.get(i, 0) == want[i] for i in range(13))


def test_toxicity(spark, empty):
    """The insults are invented: "blorf" and words that begin with "zwik"."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = words(rng, 60)
        if i % 4 == 0:
            text[5::20] = [rng.choice(["blorf", "zwik" + "".join(words(rng, 1))]) for _ in text[5::20]]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "key long, text string, toxic int"))
    score = lambda t: float(lexicon.probability(lexicon.weight_per_word(t)))
    clean = " ".join(words(rng, 30))
    assert score(f"{clean} BLORF {clean} zwikabba") > 0.7
    assert score(f"{clean} bl0rf {clean} zwіkabba") > 0.7  # a zero, and a Cyrillic letter
    assert max(score(clean), score(""), score(None)) < 0.3
    assert toxicity.score_toxicity(empty, lexicon).count() == 0
    assert toxicity.learn_lexicon(spark.createDataFrame([], "key long, text string, toxic int")).terms == {}


def test_accents_and_invisible_characters_hide_no_word():
    plain = toxicity.folded_words("such a nasty word 한글")
    assert toxicity.folded_words("such a na\u200bs\u00adty w\u00f6rd 한글") == plain
    assert toxicity.folded_words("s\u0301uch a\ufeff n\u00e1sty word 한글") == plain and len(plain) == 5


def test_only_short_words_are_remembered():
    counter = token_counts.PieceCounter([bytes([b]) for b in range(256)])
    assert counter["ab"] == 3 and counter["x" * 100_000] == 100_001 and list(counter) == ["ab"]
    darts.weighted_shingles(["one two three four " + "y" * 100_000])
    assert "three" in darts._WORDS and max(map(len, darts._WORDS)) < 100


def test_longer_lexicon_entries_take_back_shorter_ones():
    lexicon = toxicity.Lexicon({"trash": 7.0, "trash can": 0.0})
    assert lexicon.weight_per_word("trash it") == 3.5 and lexicon.weight_per_word("trash can") == 0


def test_piece_counts(docs, texts, empty):
    ranks = packing.read_ranks()
    pieces = {base64.b64decode(line.split()[0]) for line in ranks.splitlines()}

    def greedy(word):
        at = n = 0
        while at < len(word):
            at, n = next(e for e in range(min(len(word), at + 130), at, -1) if word[at:e] in pieces), n + 1
        return n

    got = {r.doc_id: (r.n_words, r.n_pieces) for r in token_counts.count_pieces(docs, ranks).collect()}
    for i, text in enumerate(texts):
        own = (text or "").split()
        assert got[i] == (len(own), sum(greedy(b" " + w.encode()) for w in own))
    counter = token_counts.PieceCounter([b"a", b"ab", b"abcd", b"bc", b"c", b"b"])
    assert [counter.count(w) for w in (b"abc", b"abcd", b"abcabcd", b"d", b"")] == [2, 1, 3, 1, 0]
    assert token_counts.count_pieces(empty, ranks).count() == 0


def test_licenses(spark, empty):
    mit = ". ".join(s[0].capitalize() for k, s in licenses.SENTENCES.items() if k in ("mit-grant", "mit-notice", "as-is", "no-liability"))
    rows = [(1, "Text.\nReleased under the MIT License.\nMore"), (2, f"Copyright X.\n\n{mit}."), (3, "A license to nothing."), (4, None), (5, ""),
            (6, "Licensed under the Apache License,\nversion 2.0. Licensed under CC BY-NC 4.0.")]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["Apache-2.0", "CC-BY-NC-4.0"]}
    assert licenses.find_licenses(empty).count() == 0


GPL_NOTICE = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
MPL_NOTICE = """  This Source Code Form is subject to the terms of the Mozilla Public
  License, v. 2.0. If a copy of the MPL was not distributed with this
  file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GPL_HEAD = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

"""


def test_licenses_in_their_usual_wording(spark):
    gpl_2, gpl_3 = GPL_NOTICE.format(";", ";", 2), GPL_NOTICE.format(":", ",", 3)
    texts = {gpl_2: "GPL-2.0-or-later", gpl_3: "GPL-3.0-or-later", MPL_NOTICE: "MPL-2.0", MIT_TEXT: "MIT",
             GPL_HEAD + gpl_3: "GPL-3.0-only", GPL_HEAD.replace("GENERAL", "LESSER GENERAL"): "LGPL-3.0-only",
             "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": "MPL-2.0"}
    texts |= {" ".join(t.split()): name for t, name in texts.items() if t in (gpl_2, gpl_3, MPL_NOTICE, MIT_TEXT)}
    texts |= {"/*\n" + "".join(f" * {line}\n" for line in t.splitlines()) + " */": name for t, name in texts.items() if t in (gpl_2, MPL_NOTICE)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in licenses.find_licenses(rows).collect()} == {i: [name] for i, name in enumerate(texts.values())}


def test_loss_differences(spark, empty):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, 40, "abc" if i % 2 else "xyz")), i % 2 == 1 and i < 40) for i in range(80)] + [(100, None, None), (101, "", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    got = {r.doc_id: r.score for r in language_models.loss_differences(table, language_models.vocabulary(table.where("is_target"))).collect()}
    assert min(got[i] for i in range(41, 80, 2)) > 0 > max(got[i] for i in range(0, 80, 2))
    assert got[100] == got[101] == 0
    none = table.where("doc_id < 0")
    assert language_models.loss_differences(none, language_models.vocabulary(none)).count() == 0


def test_all_good_documents_are_targets(spark):
    documents = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") < 25_000).cast("int").alias("quality"))
    marked = language_models.marked_targets(documents, labels.unionByName(labels))
    assert marked.count() == 30_000 and marked.where("is_target").count() == 25_000


def test_nearest(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(-2, 3, 6).tolist()) for i in range(300)] + [(1000, [0] * 6)]
    got = sorted(map(tuple, nearest.top_products(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("vec_id") % 10 == 0, 4).collect()))
    want = []
    for q, v in rows:
        if q % 10 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:4]
            want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert got == sorted(want)
    odd = spark.createDataFrame([(1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [0.5, -0.001])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.quantized(odd).collect()] == [(4, [128, -1])]
    assert nearest.top_products(nearest.quantized(odd), F.col("vec_id") % 2 == 0).count() == 0
    assert nearest.top_products(nearest.quantized(odd.limit(0)), F.lit(True)).count() == 0


def best_products(rows, is_query, k):
    """By brute force; of rows with the same id, the one with the greatest vector counts."""
    once = {i: max(v for j, v in rows if j == i) for i in {i for i, _ in rows}}
    ids = np.array(sorted(once))
    matrix = np.array([once[i] for i in ids])
    out = []
    for q in filter(is_query, ids.tolist()):
        scores = matrix @ np.array(once[q])
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out += [(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    return sorted(out)


def test_nearest_sends_only_cells_that_can_matter(spark, monkeypatch):
    rng = np.random.default_rng(11)
    centres = np.eye(8, dtype=int) * 100
    rows = [(i, (centres[i % 8] + rng.integers(-3, 4, 8)).tolist()) for i in range(2400)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    # All queries lie in one cluster: the other seven stay where they are.
    asked, sent = nearest.replicated(vectors, F.col("vec_id") % 80 == 0, 5)
    assert asked.count() == 30 and sent.where("vec_id % 8 != 0").isEmpty() and sent.count() <= 300
    # Queries everywhere: each cluster is sent to its own queries alone.
    asked, sent = nearest.replicated(vectors, F.col("vec_id") % 5 == 0, 5)
    assert sent.count() <= 2400 and sent.select("block").distinct().count() == 8
    # Small blocks and parts, and rows that occur twice.
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(nearest, "PART_VECTORS", 70)
    rows += rows[:100] + [(5, [0] * 8)]
    got = nearest.top_products(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("vec_id") % 5 == 0, 5)
    assert sorted(map(tuple, got.collect())) == best_products(rows, lambda i: i % 5 == 0, 5)


BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.
"""


def test_licenses_with_names_and_short_forms(spark):
    # The organisations are made up for the test.
    lesser = GPL_NOTICE.replace("program", "library").replace("GNU General", "GNU Lesser General")
    texts = {
        BSD_TEXT: ["BSD-2-Clause"],
        **{BSD_TEXT + BSD_NAMES.format(name): ["BSD-3-Clause"] for name in (
            "the copyright holder", "Example Inc.", "the Example Institute of Long Names, Ltd.", "Example")},
        lesser.format(";", ";", "2.1"): ["LGPL-2.1-or-later"],
        lesser.format(":", ",", 3): ["LGPL-3.0-or-later"],
        GPL_NOTICE.replace("GNU General", "GNU Affero General").format(":", ",", 3): ["AGPL-3.0-or-later"],
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\n"
        "published by the Free Software Foundation.": ["GPL-2.0-only"],
        ISC_TEXT: ["ISC"], "ISC License\n\nCopyright (c) 2020, Example\n\n" + ISC_TEXT: ["ISC"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0+ OR Apache-2.0) */": ["Apache-2.0", "GPL-2.0-or-later"],
        "# SPDX-License-Identifier: LicenseRef-Own": [],
        "Neither the name of the rose nor a license.": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: sorted(r.licenses) for r in licenses.find_licenses(rows).collect()}
    assert got == dict(enumerate(texts.values()))
