"""Find known licence texts by the digest of their canonical form.

The canonical form drops case, punctuation, spacing and copyright notices and
writes equivalent spellings alike, so reformatted copies of a licence share
one digest. The full texts lie in ``license_texts``, one file per licence; what
follows ``_`` in a file name tells versions of one text apart. Whole texts, and every line of a text taken as a text of its own,
are hash-joined to the digests of the known texts.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm.frames import documents

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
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
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Headings that often stand above a text that has none of its own.
TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "BSD License"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License", "The zlib License"),
}


def full_texts() -> list[tuple[str, str]]:
    """The texts in ``license_texts`` in the forms in which they are handed on:

    with a heading, with bullets in place of numbers, and without the advice on
    how to apply the licence.
    """
    found = []
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        name, text = file.stem.split("_")[0], file.read_text("utf-8")
        terms = re.match(r"[\s\S]*END OF TERMS AND CONDITIONS", text)
        for body in dict.fromkeys([text, terms[0] if terms else text, re.sub(r"(?m)^(\s*)\d+\. ", r"\1* ", text)]):
            found += [(name, body), *((name, f"{title}\n\n{body}") for title in TITLES.get(name, ()))]
    return found


# Licence identifier and text: full licences, and the one-line statements by
# which authors commonly place a text under a licence.
KNOWN_TEXTS = (
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n\n" + _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("ISC", "ISC License\n\n" + _ISC_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("MIT", "The MIT License\n\n" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT_GRANT),
    *full_texts(),
)

# Spellings that mean the same, each with the one to use.
SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("authorisation", "authorization"),
    ("favour", "favor"),
    ("copyright owner", "copyright holder"),
    ("per cent", "percent"),
    ("https", "http"),
)

# Words that can follow a copyright notice: how known texts begin, and what
# stands after the notices inside them.
_OPENINGS = "|".join(sorted({r"\W+".join(re.findall(r"\w+", text.lower())[:3]) for _, text in KNOWN_TEXTS if not re.match(r"\W*copyright", text.lower())} | {
    r"redistribution\s+and\s+use", r"permission\s+(?:is|to)\s", r"everyone\s+is\s+permitted", r"this\s+(?:program|library|software|font|work|file)\s",
    r"(?:licensed|released)\s+under\s", r"all\s+rights\s+reserved", r"notice\s+to\s+user", r"gnomovision\s+comes"}))

# A notice has a sign or a year and ends where a licence goes on, however the
# lines are broken, or else with its line. Without sign and year, it is one only
# right before a grant: licences speak of "copyright notice" and the like.
_NOTICE = (rf"(?:\bcopyright\s*(?:\(c\)|©|[<\[]?(?:year|yyyy)\b|\d{{4}})|(?:\(c\)|©)\s*\d{{4}})(?:[\s\S]{{0,300}}?(?=\b(?:{_OPENINGS}))|[^\n]*)"
           r"|\bcopyright\s(?!\s*(?:notice|holder|owner|law|license))[\s\S]{0,100}?(?=\b(?:permission\s+is\s+hereby|permission\s+to\s+use|redistribution\s+and\s+use))"
           r"|\ball\s+rights\s+reserved\b")


def canonical(text: Column) -> Column:
    """Lower-case words parted by single spaces, line breaks kept."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), _NOTICE, "\n"), r"[^\p{L}\p{N}\n]+", " ")


def _usual(words: Column) -> Column:
    for spelling, usual in SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def _digest(words: Column) -> Column:
    return F.sha2(words, 256)


def _joined(clean: Column) -> Column:
    """The whole text on one line; only then are spellings of two words whole."""
    return _usual(F.trim(F.regexp_replace(clean, r"\s+", " ")))


def known_digests(spark: SparkSession, texts: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """One row per distinct digest of the known texts, with its ``license``."""
    names, bodies = zip(*texts)
    return (spark.createDataFrame(pa.table({"license": names, "text": bodies}))
            .select("license", _digest(_joined(canonical(F.col("text")))).alias("digest"))
            .groupBy("digest").agg(F.min("license").alias("license")))


def scan_licenses(docs: DataFrame, texts: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """Per row of ``docs``: ``text_license`` if its whole text is a known
    text, and ``licenses``, the sorted licences of the whole text and of its
    lines. A text that is null or without words has none. Rows that share a
    ``doc_id`` share the findings.
    """
    clean = docs.select("doc_id", canonical(F.col("text")).alias("clean"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), _digest(_joined(F.col("clean"))).alias("digest")))
    lines = F.transform(F.array_distinct(F.transform(F.split(_usual(F.col("clean")), "\n"), lambda line: F.trim(line))),
                        lambda line: F.struct(F.lit(False).alias("whole"), _digest(line).alias("digest")))
    # The known texts are a constant of the library, so their digests always fit in a broadcast.
    found = (clean.select("doc_id", F.inline(F.concat(whole, lines)))
             .join(F.broadcast(known_digests(docs.sparkSession, texts)), "digest")
             .groupBy("doc_id").agg(F.max(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                                    F.sort_array(F.collect_set("license")).alias("licenses")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", "text_license", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    return scan_licenses(documents(spark, root))
