"""Licence texts found by a canonical digest.

Copies of a licence differ in case, punctuation, wrapping, copyright lines and spelling
("licence", "license").  Texts are brought to one canonical form, and the digest of the whole form is
looked up among the digests of known licences.  A document is looked up as a whole, and so are its
paragraphs and lines, because notices such as "Released under the MIT License." stand in texts of their own.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.shared import bound, table

# One-line notices by SPDX identifier; the full texts are in the folder "licences", with "_" before the name of a second wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
]

# Standard file headers by SPDX identifier, in paragraphs.  The first names the licence and also counts alone.
HEADERS = [
    ("Apache-2.0", [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."]),
    ("Apache-2.0", [
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional "
        "information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 "
        '(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."]),
    ("Apache-2.0", ['Licensed under the Apache License, Version 2.0 (the "License");']),
    ("Apache-2.0", ["The ASF licenses this file to You under the Apache License, Version 2.0"]),
    ("CC0-1.0", [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. "
        "This software is distributed without any warranty.",
        "You should have received a copy of the CC0 Public Domain Dedication along with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>."]),
    ("MPL-2.0", [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/."]),
]

# What may stand above the terms of licences that are often copied with another title or none.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}

# The GNU licences whose headers differ only in name and version.
GNU = [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
]

# Where the Free Software Foundation was when a copy was made; later copies give links instead.
ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA",
]
_ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
_END = "END OF TERMS AND CONDITIONS"

# Spellings that licence matching treats as equal, from the published SPDX matching guidelines.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "favour": "favor", "fulfil ": "fulfill ", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "licence": "license", "modelling": "modeling", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "sub license": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}


# Where a copyright notice begins, in lower case: the sign or the word before a year or a placeholder, or both together.  "Copyright license" and a clause "(c)" are wording of a licence.
_NOTICE = r"copyright\s*(?:\(c\)|©)|(?:copyright|\(c\)|©)\s*(?=[<\[{]|(?:19|20)\d\d)"
_MARK = "\u0001"


def canonical(text: Column) -> Column:
    """A text in lower case with one spelling and without punctuation; line breaks stay, and a mark stands where a copyright notice begins."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NOTICE, _MARK)
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\n{_MARK}]+", " ")
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def _digest(text: Column) -> Column:
    """Digest of a canonical text as one line, so that wrapping does not matter."""
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    for other, usual in SPELLINGS.items():
        if " " in other:
            text = F.replace(text, F.lit(other), F.lit(usual))
    return F.sha2(text, 256)


def _digests(form: Column) -> Column:
    """Digests of the whole canonical form, of each paragraph and of each line, with their kind.

    A notice ends with its paragraph, whatever the wrapping, or with its line, if the terms follow at once: both forms count.
    """
    part = lambda kind: lambda text: F.struct(F.lit(kind).alias("part"), _digest(text).alias("digest"))
    blank = r"\n[ \n]*\n"

    def by_line(lines: Column) -> Column:
        return F.concat(F.array(part("text")(lines)), F.transform(F.split(lines, blank), part("paragraph")), F.transform(F.split(lines, r"\n"), part("line")))

    def by_paragraph(paragraphs: Column) -> Column:
        return F.concat(F.array(part("text")(F.array_join(paragraphs, " "))), F.transform(paragraphs, part("paragraph")))

    whole = bound(F.transform(F.split(form, blank), lambda p: F.substring_index(p, _MARK, 1)), by_paragraph)
    return F.array_distinct(F.concat(bound(F.regexp_replace(form, f"{_MARK}.*", ""), by_line), F.when(F.contains(form, F.lit(_MARK)), whole).otherwise(F.array().cast("array<struct<part:string,digest:string>>"))))


def _gnu_headers() -> list[tuple[str, list[str]]]:
    """The file headers that the GNU licences recommend, for any later version and for one version only."""
    headers = []
    for licence, name, version in GNU:
        extents = [
            ("or-later", f"either version {version} of the License, or (at your option) any later version."), ("or-later", f"either version {version}, or (at your option) any later version."),
            ("only", f"version {version} of the License."), ("only", f"version {version}."),
        ]
        for work in ("program", "library"):
            headers += [(f"{licence}-{kind}", [
                f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation; {extent}",
                f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                f"PARTICULAR PURPOSE. See the GNU {name} Public License for more details.",
                f"You should have received a copy of the GNU {name} Public License along with this {work}; if not, write to the Free Software Foundation, Inc., {ADDRESSES[0]}."])
                for kind, extent in extents]
    return headers


def _wordings(text: str) -> set[str]:
    """The forms in which one licence text is handed out: with each address or link, and with or without its appendix."""
    forms = {text, text.partition(_END)[0] + _END} if _END in text else {text}
    linked = {re.sub(_ADDRESS, "<https://fsf.org/>", re.sub(rf"write\s+to\s+the\s+Free\s+Software\s+Foundation,\s+Inc.,\s+{_ADDRESS}", "see <https://www.gnu.org/licenses/>", t)) for t in forms}
    forms |= linked | {re.sub(_ADDRESS, address, t) for t in forms for address in ADDRESSES}
    return {re.sub(r"https?://", protocol, t) for t in forms for protocol in ("http://", "https://")}


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` (SPDX identifier) and ``text`` of the licences, file headers and notices that come with the library."""
    full = [(path.stem.partition("_")[0], path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
    for licence, text in full[:]:
        terms = text.removeprefix(TITLES.get(licence, [""])[0])
        full += [(licence, f"{title}\n{reserved}\n{terms}") for title in ["", *TITLES.get(licence, [])] for reserved in ("", "All rights reserved.") if licence in TITLES]
    headers = HEADERS + _gnu_headers()
    texts = full + [(licence, "\n\n".join(parts)) for licence, parts in headers] + [(licence, parts[0]) for licence, parts in headers]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for licence in sorted({licence for licence, _ in texts + NOTICES})]
    return spark.createDataFrame(sorted({(licence, form) for licence, text in texts for form in _wordings(text)}) + NOTICES + tags, "licence string, text string")


def licence_lookup(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``licence`` of the whole text (null if none), ``notices`` inside it (sorted identifiers).

    ``documents`` needs ``doc_id`` and ``text``, ``licences`` needs ``licence`` and ``text``; other columns are ignored.
    Null texts and texts without letters or digits match nothing.  When several licences
    share a text, the first identifier counts.  Rows that share an id share their finds; rows without an id have none.
    """
    empty = F.sha2(F.lit(""), 256)
    known = (
        licences.select("licence", F.explode(bound(canonical(F.col("text")), _digests)).alias("found"))
        .where((F.col("found.part") == "text") & (F.col("found.digest") != empty))
        .groupBy("found.digest").agg(F.min("licence").alias("known"))
    )
    finds = (
        documents.select("doc_id", F.explode(bound(canonical(F.col("text")), _digests)).alias("found"))
        .select("doc_id", "found.part", "found.digest").join(known, "digest")
        .groupBy("doc_id").agg(
            F.min(F.when(F.col("part") == "text", F.col("known"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(F.col("part") != "text", F.col("known")))).alias("notices"))
    )
    return documents.select("doc_id").join(finds, "doc_id", "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def build_licence_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices of every document."""
    return licence_lookup(table(spark, folder, "documents"), known_licences(spark))
