"""Licences of files: from their own text, or from the nearest licence file.

Whole files and comment blocks are compared with full licence texts and standard
headers, paragraphs and lines with headers and one-line notices, by the cosine of
sparse TF-IDF vectors with word frequencies counted over all files. A file without
a licence of its own takes that of the licence file in the nearest folder above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib import resources
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.llm.columns import cut, map_texts, slices, small

LEAST_COSINE = 0.7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
# Usual one-line notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _gnu_header(kind: str, version: str) -> list[str]:
    """The grant of a GNU licence's standard header, and the whole header."""
    name = f"GNU {kind} General Public License".replace("  ", " ")
    grant = (
        f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    )
    return [grant, (
        f"{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} "
        "along with this program. If not, see <https://www.gnu.org/licenses/>."
    )]


# Standard headers of source files.
HEADERS = [
    *[(f"{short}-{version}{'' if '.' in version else '.0'}", header) for short, kind, version in (
        ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library", "2"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3"), ("AGPL", "Affero", "3"),
    ) for header in _gnu_header(kind, version)],
    ("Apache-2.0", (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied. See the License for the specific language governing permissions and limitations under the License."
    )),
    ("Apache-2.0", (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work "
        "for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 "
        '(the "License"); you may not use this file except in compliance with the License.'
    )),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/."
    )),
]
_WORD = re.compile(r"\w+")
# A tag that names the licence outright, with one identifier or an expression of several.
_SPDX_ID = r"\(*\w[\w.-]*(?<![.-])\+?\)*"
_SPDX = re.compile(rf"spdx-license-identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:and|or|with)[ \t]+{_SPDX_ID})*)", re.I | re.A)
_SPDX_RANGE = re.compile(r"(?:-only|-or-later|\+)(?=[\s)]|$)", re.I)
# Comments of several lines. One that isn't closed runs to the end of the text.
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--.*?(?:-->|\Z)|(?:^[ \t]*(?:#|//|;|--|%|dnl\b|rem\b)[^\n]*(?:\n|\Z)){2,}", re.S | re.M)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _full_texts() -> list[tuple[str, str]]:
    """Full licence texts, by file name. They serve comparison only: those of
    AGPL-3.0, CC-BY-4.0 and CC-BY-NC-4.0 are put together from related licences."""
    files = sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]


class NoticeMatcher:
    """Cosine of texts with licences, for given document frequencies."""

    def __init__(self, n_docs: int, frequency: dict[str, int]):
        full = _full_texts()
        templates = [*full, *HEADERS, *TEMPLATES]
        counts = [Counter(_words(text)) for _, text in templates]
        self.names = [name for name, _ in templates]
        self.full, self.blocks, self.passages = slice(0, len(full)), slice(0, len(full) + len(HEADERS)), slice(len(full), None)
        self.code = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        self.weight = np.array([math.log((1 + n_docs) / (1 + frequency.get(w, 0))) + 1 for w in self.code])
        self.unseen = math.log(1 + n_docs) + 1  # of words in no template: as if rare
        self.vectors = np.zeros((len(self.code), len(templates)))
        for k, count in enumerate(counts):
            for w, n in count.items():
                self.vectors[self.code[w], k] = n * self.weight[self.code[w]]
        self.vectors /= np.sqrt((self.vectors**2).sum(axis=0))
        # Without any of these words, the rarest that are enough, a passage
        # can't reach the least cosine with a header or notice.
        self.anchors = set()
        words = list(self.code)
        for vector in self.vectors.T[self.passages]:
            rest = 1.0
            for i in sorted(np.flatnonzero(vector), key=lambda i: (-self.weight[i], i)):
                if rest < LEAST_COSINE**2:
                    break
                self.anchors.add(words[i])
                rest -= vector[i] ** 2

    def _closest(self, words: Iterable[str], among: slice) -> tuple[str | None, float]:
        """The closest template, ties to the first one."""
        counts = Counter(words)
        known = [w for w in counts if w in self.code]
        if not known:
            return None, 0.0
        at = [self.code[w] for w in known]
        vector = np.array([counts.pop(w) for w in known]) * self.weight[at]
        norm = math.sqrt(vector @ vector + self.unseen**2 * sum(n * n for n in counts.values()))
        cosines = np.round(vector @ self.vectors[at, among] / norm, 12)
        best = int(cosines.argmax())
        return (self.names[among][best], float(cosines[best])) if cosines[best] >= LEAST_COSINE else (None, 0.0)

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence that the text is as a whole; else that of its first SPDX tag;
        else that of the closest comment block; else that of the closest paragraph or line.

        A tag counts as a match of 1. Its expression is kept as written, without
        ``-only``, ``-or-later`` and ``+``, which the other names don't tell apart."""
        lower = (text or "").lower()
        lines = [_WORD.findall(line) for line in lower.split("\n")]
        whole = self._closest(chain.from_iterable(lines), self.full)
        if whole[0]:
            return whole
        tag = _SPDX.search(text) if "spdx-license-identifier:" in lower else None
        if tag:
            return _SPDX_RANGE.sub("", tag[1]), 1.0
        if all(map(self.anchors.isdisjoint, lines)):
            return whole
        found = max((self._closest(_WORD.findall(m[0]), self.blocks) for m in _COMMENT.finditer(lower)), key=lambda f: f[1], default=whole)
        if found[0]:
            return found
        # Comment marks are no words, so they neither count nor join paragraphs.
        for filled, run in groupby(lines, bool):
            paragraph = list(run) if filled else []
            near = [line for line in paragraph if not self.anchors.isdisjoint(line)]
            for words in [*near, *([chain.from_iterable(paragraph)] if near and len(paragraph) > 1 else [])]:
                found = max(found, self._closest(words, self.passages), key=lambda f: f[1])
        return found


def fit_notices(files: DataFrame) -> NoticeMatcher:
    """Count in how many of all files each word of the templates occurs."""
    vocabulary = frozenset(w for _, text in chain(_full_texts(), HEADERS, TEMPLATES) for w in _words(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0).to_pylist():
                    total[""] += 1
                    total.update(vocabulary.intersection((text or "").lower().translate(_MARKS).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counts = dict(map(tuple, files.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect()))
    return NoticeMatcher(counts.pop("", 0), counts)


_MARKS = {c: " " for c in range(128) if not chr(c).isalnum() and c != ord("_")}


def file_licenses(files: DataFrame) -> DataFrame:
    """``(doc_id, path, license, cosine, licence_folder)`` for every row of
    ``files`` ``(doc_id, path, text)``.

    ``licence_folder`` is set where the licence is inherited. Among licence
    files of one folder the closest match counts, ties to the first name. Null
    texts have no notice, null paths inherit nothing, and files that neither have
    nor inherit a licence keep null. Row by row, so repeated rows stay.
    """
    matcher = files.sparkSession.sparkContext.broadcast(fit_notices(files))

    def match(keys: list, texts: list) -> dict:
        found = [matcher.value.best(t) for t in texts]
        return {"doc_id": [k["doc_id"] for k in keys], "path": [k["path"] for k in keys], "license": [n for n, _ in found], "cosine": [c if n else None for n, c in found]}

    own = cut(
        map_texts(files.select(F.struct("doc_id", "path").alias("file"), "text"), match, "doc_id bigint, path string, license string, cosine double", "file")
        .withColumns({"folder": F.regexp_extract("path", r"^(.*?)/?[^/]*$", 1), "name": F.regexp_extract("path", r"([^/]*)$", 1)})
    )
    granted = (
        own.filter(F.col("license").isNotNull() & F.col("name").rlike(LICENCE_FILE))
        .groupBy(F.col("folder").alias("above")).agg(F.min_by("license", F.struct(-F.col("cosine"), "name", "license")).alias("inherited"))
    )
    # Folders, not files, look for the nearest licence above them.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size("parts")), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice("parts", F.lit(1), n), "/").alias("above")))
    nearest = cut(
        own.filter("license is null and folder is not null").select("folder").distinct().withColumn("parts", parts)
        .select("folder", F.explode(above).alias("a")).select("folder", "a.*").join(granted, "above")
        .groupBy("folder").agg(F.max_by(F.struct("inherited", "above"), "depth").alias("found"))
    )
    return own.join(small(nearest), "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "found.inherited").alias("license"), "cosine",
        F.when(F.col("license").isNull(), F.col("found.above")).alias("licence_folder"),
    )
