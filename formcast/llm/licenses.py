"""Licence scan of a file tree.

An SPDX tag names the licence itself.  Other statements about licences, from single
sentences to the whole notice or licence in a file, are compared with full licence
texts and usual notices by the cosine of their TF-IDF weights.  A file without a
statement of its own takes the licence of the nearest directory above it that
holds a licence file.  All of it is column expressions, aggregates and joins on
directories.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full licence texts, each in a file named after its SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"
_GNU_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation; {version}.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""


def _gnu_notices(kind: str, version: str) -> list[str]:
    name = f"GNU {kind}General Public License"
    return [_GNU_NOTICE.format(name=name, version=v) for v in (
        f"version {version} of the License", f"either version {version} of the License, or (at your option) any later version")]


# Usual notices and short wordings by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *_gnu_notices("", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", *_gnu_notices("", "2")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", *_gnu_notices("Lesser ", "2.1")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *_gnu_notices("Lesser ", "3")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3",
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", *_gnu_notices("Affero ", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "Mozilla Public License Version 2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "ISC": ["Licensed under the ISC License"],
    "CC0-1.0": ["Licensed under CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
# A sentence, line or paragraph speaks of a licence if it holds one of these.
CUE = r"(?i)licen[sc]|permission|redistribution|public domain|creative commons|\bcc[ -]by|\bcc0\b"
SENTENCE_END = r"\n|(?<=[.!?])\s+"
# Lines without a letter or digit, such as those of a comment's frame, divide paragraphs.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*)*)"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]es?|copying|unlicen[sc]e)([-_. ][^/]*)?$"
# Source files about licences are no licence files.
SOURCE_FILE = r"(?i)\.(py|js|ts|jsx|tsx|java|kt|scala|c|cc|cpp|h|hpp|cs|go|rs|rb|php|pl|sh|sql|json|ya?ml|toml|css)$"
# Terms are looked up in so many small maps, as a lookup reads a map from its start.
MAPS = 4096


def statements(text: Column) -> Column:
    """The terms of each sentence and paragraph that speaks of a licence, and of all such paragraphs together."""
    spoken = lambda parts: F.filter(parts, lambda s: s.rlike(CUE))
    paragraphs = spoken(F.split(text, PARAGRAPH_END))
    whole = F.array_join(paragraphs, "\n")
    wrapped = F.split(F.regexp_replace(whole, r"(?<![.!?])\n", " "), SENTENCE_END)
    parts = F.array_distinct(F.concat(spoken(F.split(text, SENTENCE_END)), spoken(wrapped), paragraphs, F.array(whole)))
    return F.when(text.rlike(CUE), F.array_distinct(
        F.transform(parts, lambda s: F.regexp_extract_all(F.lower(s), F.lit(TERM), F.lit(0)))))


def _rarity(files: DataFrame, text_column: str, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of the template terms, and of any rarer term, over all sentences about licences."""
    text = F.col(text_column)
    sentences = F.when(text.rlike(CUE), F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(CUE)))
    spoken = files.select(F.explode(sentences).alias("s")).select(
        F.regexp_extract_all(F.lower("s"), F.lit(TERM), F.lit(0)).alias("terms"))
    counts = dict(spoken.select(F.explode(F.array_union(F.array_distinct("terms"), F.array(F.lit(""))))
                                .alias("term")).where(F.col("term").isin(["", *vocabulary]))
                  .groupBy("term").count().collect())
    total = counts.get("", 0)
    return ({t: math.log((2 + total) / (1 + counts.get(t, 0))) + 1 for t in vocabulary}, math.log(2 + total) + 1)


def _template_terms() -> list[tuple[str, list[str]]]:
    """The terms of each wording, of each notice's first paragraph, and of each full text with and without its other paragraphs."""
    wordings = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    wordings += [(file.stem, file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    found = {}
    for name, text in wordings:
        spoken = [p for p in re.split(r"\n[\W_]*\n", text) if re.search(CUE, p)]
        grant = next((p for p in spoken if len(p) > 150), spoken[0])
        for part in (text, "\n".join(spoken), grant):
            found.setdefault(tuple(re.findall(TERM, part.lower())), name)
    return [(name, list(terms)) for terms, name in found.items()]


def stated_license(terms: Column, templates: list[tuple[str, list[str]]], rarity: dict[str, float], rarest: float) -> Column:
    """The template nearest to any of the statements, as ``score`` and ``license``."""
    # For each term its part in the product with each template, and last its own weight.
    rows = {t: [0.0] * len(templates) + [w] for t, w in rarity.items()}
    for k, (_, own) in enumerate(templates):
        weights = {t: own.count(t) * rarity[t] for t in set(own)}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        for t, w in weights.items():
            rows[t][k] = w / norm * rarity[t]
    maps: list[dict[str, list[float]]] = [{} for _ in range(MAPS)]
    for t, row in rows.items():
        maps[zlib.crc32(t.encode()) % MAPS][t] = row
    known = F.from_json(F.lit(json.dumps(maps)), "array<map<string,array<double>>>")
    nothing = F.array_repeat(F.lit(0.0), len(templates) + 1)
    names = F.array(*[F.lit(name) for name, _ in templates])

    def nearest(own: Column) -> Column:
        def add(acc: Column, x: Column) -> Column:
            # Equal terms follow each other: the squares of their counts are sums of odd numbers.
            again = F.when(x["term"] == acc["term"], acc["again"] + 2).otherwise(1.0)
            w = F.coalesce(F.get(x["row"], F.lit(len(templates))), F.lit(rarest))
            return F.struct(x["term"].alias("term"), again.alias("again"), (acc["norm"] + again * w * w).alias("norm"),
                            F.when(x["row"].isNull(), acc["dots"]).otherwise(
                                F.zip_with(acc["dots"], x["row"], lambda a, b: a + b)).alias("dots"))

        rows = F.transform(F.sort_array(own), lambda t: F.struct(
            t.alias("term"), F.try_element_at(F.get(known, (F.crc32(t.cast("binary")) % MAPS).cast("int")), t).alias("row")))
        start = F.struct(F.lit("").alias("term"), F.lit(0.0).alias("again"), F.lit(0.0).alias("norm"), nothing.alias("dots"))
        return F.aggregate(rows, start, add, lambda acc: F.array_max(F.zip_with(
            F.slice(acc["dots"], 1, len(templates)), names, lambda d, name: F.struct(
                F.round(d / F.sqrt(acc["norm"]), 6).alias("score"), name.alias("license")))))

    return F.array_max(F.transform(F.filter(terms, lambda t: F.size(t) > 0), nearest))


def directory(path: Column) -> Column:
    """The directory of a path, empty at the top."""
    return F.regexp_extract(path, "^(.*)/", 1)


def scan_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text",
                  keep: list[str] | None = None, least: float = 0.7) -> DataFrame:
    """``files`` with ``license``, ``score``, ``origin`` and ``license_directory``.

    ``origin`` is ``stated`` where the text has an SPDX tag or a statement in it
    comes within a cosine of ``least`` to a template, ``inherited`` where the
    nearest directory at or above the file's own that holds a licence file gives
    one, and else null, as the other columns are.  A licence file that matches
    nothing gives none, so nothing is inherited from further up.  Of several
    licence files in a directory the clearest counts, and of equal ones the last
    by name.  A tag counts as it stands, with score 1.  Null texts state nothing, null paths
    inherit nothing, repeated rows get equal results; existing columns of the new
    names give way.
    """
    new = ("license", "score", "origin", "license_directory")
    kept = [c for c in (files.columns if keep is None else keep) if c.lower() not in new]
    templates = _template_terms()
    vocabulary = sorted({t for _, terms in templates for t in terms})
    best = stated_license(F.col("_terms"), templates, *_rarity(files, text_column, vocabulary))
    tag = F.regexp_extract(text_column, TAG, 1)
    tagged = F.struct(F.lit(1.0).alias("score"), F.col("_tag").alias("license"))
    stated = (files.select(*kept, F.col(path_column).alias("_path"), tag.alias("_tag"), statements(F.col(text_column)).alias("_terms"))
              .select(*kept, "_path", directory(F.col("_path")).alias("_dir"),
                      F.when(F.col("_tag") != "", tagged).when(F.size("_terms") > 0, best).alias("_own"))
              .withColumn("_own", F.when(F.col("_own.score") >= least, F.col("_own"))))
    licensed = (stated.where(F.col("_path").rlike(LICENSE_FILE) & ~F.col("_path").rlike(SOURCE_FILE))
                .groupBy(F.col("_dir").alias("_above")).agg(F.max("_own").alias("_given")))
    # Each directory looks up all directories above it; files only look up their own.
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (stated.select("_dir").where("_dir is not null").distinct()
               .select("_dir", F.explode(F.array_distinct(above)).alias("_above"))
               .join(licensed, "_above").groupBy("_dir")
               .agg(F.max_by(F.struct("_above", "_given"), F.length("_above")).alias("_from")))
    own, given = F.col("_own").isNotNull(), F.col("_from._given").isNotNull()
    return stated.join(nearest, "_dir", "left").select(
        *kept, F.when(own, F.col("_own.license")).otherwise(F.col("_from._given.license")).alias("license"),
        F.when(own, F.col("_own.score")).otherwise(F.col("_from._given.score")).alias("score"),
        F.when(own, "stated").when(given, "inherited").alias("origin"),
        F.when(~own & given, F.col("_from._above")).alias("license_directory"))
