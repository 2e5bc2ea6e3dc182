"""Find the licences that texts state, sentence by sentence.

Texts are normalised, with marks where sentences and their parts may begin and
end, and known licence sentences are looked up between marks. The
identifiers of those found, in the order of the text, are matched against rules,
the most specific first; a rule takes the sentences it matches, so that a licence
text isn't reported again under a rule that needs only part of it.

Everything is column expressions on one row, without any shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table

# Identifier and sentence, in the normal form that marked_text() gives, without marks. A * stands for a name of up to twelve words.
SENTENCES = {
    "apache-2.0-ref": ["licensed under the apache license version 2.0",
                       "licensed under the apache license version 2.0 the license",
                       "this project is licensed under the apache license version 2.0"],
    "apache-compliance": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at"],
    "apache-as-is": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "apache-see": ["see the license for the specific language governing permissions and limitations under the license"],
    "mit-ref": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license"],
    "mit-title": ["mit license", "the mit license mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "no-liability": ["in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"],
    "gpl-3-ref": ["this work is licensed under the gnu general public license version 3",
                  "licensed under the gnu general public license version 3"],
    "cc-by-nc-4.0-ref": ["licensed under cc by-nc 4.0", "this work is licensed under cc by-nc 4.0"],
    "cc-by-4.0-ref": ["licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa-4.0-ref": ["licensed under cc by-sa 4.0", "this work is licensed under a creative commons attribution-sharealike 4.0 international license"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-endorse": ["neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
                    "neither the names of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
                    "neither the name of * nor the names of contributors may be used to endorse or promote products derived from this software without specific prior written permission",
                    "the name of * may not be used to endorse or promote products derived from this software without specific prior written permission"],
    "isc-title": ["isc license", "the isc license"],
    "isc-grant": ["permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
                  "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "0bsd-grant": ["permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted"],
    "mpl-2.0-ref": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "mpl-2.0-title": ["mozilla public license version 2.0"],
    "apache-2.0-title": ["apache license version 2.0 january 2004", "apache license version 2.0 january 2004 http www.apache.org/licenses"],
    "gpl-2-title": ["gnu general public license version 2 june 1991"],
    "gpl-3-title": ["gnu general public license version 3 29 june 2007"],
    "lgpl-2.1-title": ["gnu lesser general public license version 2.1 february 1999"],
    "lgpl-3-title": ["gnu lesser general public license version 3 29 june 2007"],
    "fsf-verbatim": ["everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"],
    "agpl-3-title": ["gnu affero general public license version 3 19 november 2007"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}
# The notices that programs carry under the GNU licences differ in the licence's name, its version and what they call the program.
GNU_LICENSES = {"gpl": ("general", ["2", "3"]), "lgpl": ("lesser general", ["2.1", "3"]), "agpl": ("affero general", ["3"])}
_PROGRAMS = ["program", "library", "software", "file"]
_FREE = "this {} is free software you can redistribute it and/or modify it under the terms of the gnu {} public license"
SENTENCES["gnu-no-warranty"] = [
    f"this {p} is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"
    for p in _PROGRAMS]
for _short, (_name, _versions) in GNU_LICENSES.items():
    SENTENCES[f"{_short}-see"] = [f"see the gnu {_name} public license for more details"]
    for _v in _versions:
        SENTENCES[f"{_short}-{_v}-free"] = [
            f"{_FREE.format(p, _name)} as published by the free software foundation either version {_v} of the license or at your option any later version"
            for p in _PROGRAMS]
        SENTENCES[f"{_short}-{_v}-only"] = [
            f"{_FREE.format(p, _name)} version {_v} as published by the free software foundation" for p in _PROGRAMS]

# Licence and the identifiers that state it, in order. Earlier rules go first.
RULES = [
    # Whole texts of the GPL end with the notice to put into programs, which says no more about the licence.
    ("GPL-3.0-only", ["gpl-3-title", "fsf-verbatim", "gpl-3-free", "gnu-no-warranty", "gpl-see"]),
    ("GPL-2.0-only", ["gpl-2-title", "fsf-verbatim", "gpl-2-free", "gnu-no-warranty", "gpl-see"]),
    ("AGPL-3.0-only", ["agpl-3-title", "fsf-verbatim", "agpl-3-free", "gnu-no-warranty", "agpl-see"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title", "fsf-verbatim", "lgpl-2.1-free", "gnu-no-warranty", "lgpl-see"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is", "no-liability"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2.0-ref", "apache-compliance", "apache-copy", "apache-as-is", "apache-see"]),
    ("ISC", ["isc-title", "isc-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-title"]),
    ("0BSD", ["0bsd-grant"]),
    ("GPL-3.0-only", ["gpl-3-ref"]),
    ("Apache-2.0", ["apache-2.0-ref"]),
    ("MIT", ["mit-ref"]),
    ("MIT", ["mit-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-ref"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-ref"]),
    ("CC-BY-4.0", ["cc-by-4.0-ref"]),
    ("MPL-2.0", ["mpl-2.0-ref"]),
    ("MPL-2.0", ["mpl-2.0-title"]),
    ("Apache-2.0", ["apache-2.0-title"]),
    ("GPL-3.0-only", ["gpl-3-title"]),
    ("GPL-2.0-only", ["gpl-2-title"]),
    ("AGPL-3.0-only", ["agpl-3-title"]),
    ("LGPL-3.0-only", ["lgpl-3-title"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title"]),
    ("Unlicense", ["unlicense"]),
]
for _short, (_, _versions) in GNU_LICENSES.items():
    for _v in _versions:
        _licence = f"{_short.upper()}-{_v if '.' in _v else _v + '.0'}"
        RULES += [(f"{_licence}-or-later", [f"{_short}-{_v}-free"]), (f"{_licence}-only", [f"{_short}-{_v}-only"])]
# Licences named by their SPDX identifiers, the older ones without "only" and with a plus sign included.
SPDX_NAMES = {name.lower(): name for name, _ in RULES}
SPDX_NAMES |= {name.lower().removesuffix("-only"): name for name, _ in RULES if name.endswith("-only")}
SPDX_NAMES |= {name.lower().removesuffix("-or-later") + "+": name for name, _ in RULES if name.endswith("-or-later")}
RULES += [(name, [f"spdx-{name.lower()}"]) for name in dict.fromkeys(SPDX_NAMES.values())]
# Every known sentence has one of these, so other texts are passed over.
_HINT = r"(?i)licen[sc]e|permission|copyright|redistribut|warrant|free software|unencumbered"
# A sentence ends at a blank line, or at a mark with white space after it, but for the one in "v. 2.0".
_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n"
# Here a sentence may begin or end, or just go on: after a colon or semicolon, and at a line that begins with a capital or a sign.
_PART = r"(?<=[:;])\s+|\n(?=\s*[\p{Lu}*#/-])"


def marked_text(text: Column) -> Column:
    """Lower case, with single spaces for everything but letters, digits and the signs inside words and versions.

    Sentences end with the character 1, parts of sentences with the character 2.
    """
    marked = F.regexp_replace(F.regexp_replace(text, _END, " \x01 "), _PART, " \x02 ")
    plain = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}./\x01\x02-]+", " ")
    plain = F.regexp_replace(plain, r"(?<![\p{L}\p{N}])[./-]+|[./-]+(?![\p{L}\p{N}])", "")
    return F.regexp_replace(F.concat(F.lit("\x01 "), plain, F.lit(" \x01")), " +", " ")


def _known_sentences() -> str:
    """A pattern for all known sentences, the longest first, each from mark to mark and whole or in parts."""
    forms = sorted((form for forms in SENTENCES.values() for form in forms), key=len, reverse=True)
    # Names may hold full stops, which look like ends of sentences.
    name = r"[^ \x01\x02]+(?:[ \x01\x02]+[^ \x01\x02]+){0,11}?[\x01 ]*"
    words = lambda form: r"[ \x02]+".join(name if w == "*" else re.escape(w) for w in form.split())
    return r"(?<=[\x01\x02] )(" + "|".join(map(words, forms)) + r")(?= [\x01\x02])"


def _without_name(sentence: Column) -> Column:
    """A sentence with a * in place of the name, as in the table of known ones."""
    for before, after in sorted({tuple(form.split("*")) for forms in SENTENCES.values() for form in forms if "*" in form}):
        sentence = F.regexp_replace(sentence, f"^{before}.*{after}$", f"{before}*{after}")
    return sentence


def _spdx_names(text: Column) -> Column:
    """Identifiers of the known licences in the text's SPDX lines."""
    lines = F.regexp_extract_all(text, F.lit(r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)"), F.lit(1))
    names = F.flatten(F.transform(lines, lambda line: F.split(F.lower(line), r"[^\p{L}\p{N}.+-]+")))
    known = F.create_map(*(F.lit(x) for short, name in SPDX_NAMES.items() for x in (short, f"spdx-{name.lower()}")))
    return F.filter(F.transform(names, lambda name: F.try_element_at(known, name)), lambda name: name.isNotNull())


def find_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``licenses`` and ``sentences`` for every row of ``df``.

    ``sentences`` has the identifiers of the known sentences in text order and then
    those of the licences named in SPDX lines, ``licenses`` the licences whose rules they meet, each once, in rule order. A
    text without any has two empty lists, and so has a null one. Repeated rows
    each get a row; an empty table gives none. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    known = F.create_map(*(F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (form, name)))
    sentences = F.regexp_extract_all(marked_text(text), F.lit(_known_sentences()), F.lit(1))
    names = F.transform(sentences, lambda s: F.element_at(known, _without_name(F.regexp_replace(s, r"[ \x01\x02]+", " "))))
    names = F.concat(names, _spdx_names(text))
    none = F.array().cast("array<string>")
    found = df.select(F.col(id_col).alias("doc_id"), F.when(text.rlike(_HINT), names).otherwise(none).alias("sentences"))

    # The sequence as text: ";a;;b;;c;". A rule met is cut out, leaving a mark that nothing matches across.
    sequence = F.concat(F.lit(";"), F.array_join("sentences", ";;"), F.lit(";"))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f";{i};" for i in ids)).alias("ids")) for name, ids in RULES))
    start = F.struct(sequence.alias("left"), none.alias("met"))
    matched = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"), F.array_append(state["met"], rule["name"]).alias("met")))
        .otherwise(state))
    return found.select("doc_id", F.when(F.size("sentences") > 0, F.array_distinct(matched["met"])).otherwise(none).alias("licenses"), "sentences")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
