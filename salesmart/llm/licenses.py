"""Recognise known licence texts, however they are cased, punctuated or spelt.

A text is brought to a canonical form: lower case, no title or copyright lines, one
spelling for words that licences write in several ways, words parted by one
space. Its SHA-256 digest is looked up among the digests of known texts. The
units looked up are each whole document and each of its lines, since a
document may carry a one-line notice among other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import NOT_ALNUM, join_rows, keyed, words_of

#: Spellings that licence texts use for the same word or phrase, as they stand between single spaces.
EQUIVALENT = {
    "licence": "license", "sublicence": "sublicense", "sub license": "sublicense", "organisation": "organization",
    "merchantibility": "merchantability", "non infringement": "noninfringement", "non commercial": "noncommercial",
    "copyright holder": "copyright owner", "per cent": "percent", "whilst": "while",
}

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Known texts: SPDX identifier and the wording, as published; copyright lines are left out.
KNOWN_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + """3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_END),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: Longer licences, as published: SPDX identifier and the digest of the canonical form.
KNOWN_DIGESTS = [
    ("Apache-2.0", "afb9acb3cdcc9f62c0dea807e61b180de74a942420602bc66a8347548ea757ac"),
    ("CC0-1.0", "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e"),
    ("GFDL-1.2-only", "c9f3f6bf311f86a90d37f5cd27e5e256fccef867c154f28b2eecded3fabbf173"),
    ("GFDL-1.3-only", "45be0fac18364669aa9ff8ef778825466b77393a72f1eb4bcf9d21d14e31f2be"),
    ("GPL-1.0-only", "4f278a040360eb0d18ace3bf3f62d1e74dee08b19147ca10d1ce2958679f092c"),
    ("GPL-2.0-only", "c54789b4463f7f0bf69a5554cc8f54c00f942c42d36090c7e43b7215997e16a2"),
    ("GPL-3.0-only", "d483950a9166777de10214522b2c1a6e3e3b5b1b2a0772522374ac9f1ae1f6ad"),
    ("LGPL-2.0-only", "b8161f415f198aa11d8103e68eda8d57f867c2cc4d51af1365a85f9e60391232"),
    ("LGPL-2.1-only", "454e27b848972dcc2b01a4332ec948ecfd1bc9e8f8cd291f18ae597a062fd6f0"),
    ("LGPL-3.0-only", "e1c7b25e9116bcad127297bbfb82e6a89822822ba6bfa3af9eae995aad877765"),
    ("MPL-1.1", "64a49d83bd8fd7a03e3441cca62f1c189748f458c0dcc541f24fe62524b4d833"),
    ("MPL-2.0", "95f6a0d094cf3da6a140310541c7b576789031b600469b70877b34f97918e4c9"),
]

#: A line that names a copyright owner; "copyright notice" inside a sentence is not one.
_COPYRIGHT_LINE = r"(?m)^[\s*#/;-]*(copyright\s*(\(c\)|©|\d)|\(c\)\s|©).*$(\s*all rights reserved\.?[ \t\r]*$)?"
#: A first line that only names the licence, with more text below it.
_TITLE_LINE = r"\A\s*[^\n]{0,60}\blicen[cs]e\b[ \t]*(\([^)\n]*\))?:?[ \t\r]*\n(?=\s*\S)"


def canonical(text: Column) -> Column:
    """The canonical form of a text; empty if nothing but copyright lines and punctuation is in it."""
    out = F.regexp_replace(F.lower(text), _TITLE_LINE, "")
    owned = F.contains(out, F.lit("copyright")) | F.contains(out, F.lit("(c)")) | F.contains(out, F.lit("©"))
    out = F.when(owned, F.regexp_replace(out, _COPYRIGHT_LINE, " ")).otherwise(out)
    for mark in "“”‘’–—":
        out = F.replace(out, F.lit(mark), F.lit(" "))
    out = F.array_join(words_of(out, NOT_ALNUM), " ")
    for old, new in EQUIVALENT.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """``digest, license`` of the given ``(license, text)`` pairs."""
    return (spark.createDataFrame(texts, "license string, text string")
            .select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").distinct())


def scan_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Keyed rows with ``digest``, ``license`` of the whole text and ``notices``, the licences of single lines.

    ``license`` is null and ``notices`` empty where nothing is known. A null
    text counts as empty, and an empty canonical form matches nothing.
    """
    spark = docs.sparkSession
    known = F.broadcast(known_digests(spark, texts or KNOWN_TEXTS).unionByName(
        spark.createDataFrame(KNOWN_DIGESTS, "license string, digest string")))
    text = F.coalesce("text", F.lit(""))
    whole = keyed(docs, F.sha2(canonical(text), 256).alias("digest")).join(known, "digest", "left")
    lines = (keyed(docs, F.explode(F.split(text, "\n")).alias("line")).filter(F.trim("line") != "")
             .select("doc_id", "text_hash", F.sha2(canonical(F.col("line")), 256).alias("digest"))
             .join(known, "digest").groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_set("license")).alias("notices")))
    return (join_rows(whole, lines, "left")
            .withColumn("notices", F.coalesce("notices", F.array().cast("array<string>"))))


def scan_licenses_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document is or carries."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "digest", "license", "notices")
