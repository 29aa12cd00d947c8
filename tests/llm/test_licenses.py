"""Licence scan: notices, near notices and inheritance by folder."""

from __future__ import annotations

import math
import random
from collections import Counter
from importlib import resources

from jamlens.llm.licenses import HEADERS, LEAST_COSINE, TEMPLATES, NoticeMatcher, file_licenses


def test_every_notice_finds_its_licence():
    matcher = NoticeMatcher(1000, {"the": 900, "of": 800, "to": 700})
    for name, notice in TEMPLATES:
        assert matcher.best(f"first line\n  # {notice.upper()}\nlast")[0] == name
    assert matcher.best("A licence to the general public of this work.")[0] is None
    assert matcher.best(None) == matcher.best("") == (None, 0.0)


def licence_text(name):
    return (resources.files("jamlens.llm") / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")


def test_whole_licence_files_and_wrapped_headers():
    matcher = NoticeMatcher(1000, {"the": 900, "of": 800, "to": 700})
    for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC0-1.0", "MPL-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause"):
        text = licence_text(name)
        assert matcher.best(f"Copyright 2020 Some Name\n\n{text}")[0] == name
        source = "int answer(void) { return some_other_value; }\n" * 200
        assert matcher.best("/*\n" + "".join(f" * {line}\n" for line in text.split("\n")) + " */\n" + source)[0] == name
    header = """#!/bin/sh
# tool.sh - does things
# Copyright (C) 2020 Some Name
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; see the licence for details.

echo done
"""
    assert matcher.best(header)[0] == "GPL-2.0"
    assert matcher.best(header.replace("version 2", "version 3").replace("# ", ""))[0] == "GPL-3.0"


def test_nearest_folder_wins(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [
        (1, "a/LICENSE", mit), (2, "a/b/COPYING.txt", apache), (3, "a/b/c/x.py", "code"), (4, "a/bb/x.py", None), (5, "a/b/y.py", f"x\n// {mit}\n"),
        (6, "x.py", ""), (7, None, "code"), (8, "z/license.md", "nothing here"), (9, "z/y.py", "code"), (10, "a/LICENSE-2", "code"), (3, "a/b/c/x.py", "code"),
    ]
    table = spark.createDataFrame([(*f, "x") for f in files], "doc_id bigint, path string, text string, folder string")
    got = [(r.doc_id, r.license, r.licence_folder) for r in file_licenses(table).collect()]
    found = {1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("Apache-2.0", "a/b"), 4: ("MIT", "a"), 5: ("MIT", None), 10: ("MIT", "a")}
    assert {doc_id: rest for doc_id, *rest in got} == {f[0]: list(found.get(f[0], (None, None))) for f in files} and len(got) == len(files)
    assert file_licenses(table.limit(0)).collect() == []


def test_identifier_tags():
    matcher = NoticeMatcher(1000, {})
    tags = {
        "// SPDX-License-Identifier: MIT": "MIT", "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0", "<!-- spdx-license-identifier:Apache-2.0-->": "Apache-2.0",
        "# SPDX-License-Identifier: (GPL-2.0+ OR MIT) AND BSD-3-Clause": "(GPL-2.0 OR MIT) AND BSD-3-Clause", "# SPDX-License-Identifier: Zlib.\nOR x": "Zlib",
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": "GPL-2.0 WITH Classpath-exception-2.0",
    }
    for line, name in tags.items():
        assert matcher.best(f"x\n{line}\ncode") == (name, 1.0)
    assert matcher.best("SPDX-License-Identifier:\nnone") == (None, 0.0)


def test_lines_match_plain_cosines():
    rng = random.Random(3)
    frequency = {"the": 900, "license": 300, "under": 400, "this": 700}
    matcher = NoticeMatcher(1000, frequency)
    weight = lambda w: math.log(1001 / (1 + frequency.get(w, 0))) + 1
    vector = lambda text: {w: n * weight(w) for w, n in Counter("".join(c if c.isalnum() or c == "_" else " " for c in text.lower()).split()).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    notices = [(name, vector(text)) for name, text in [*HEADERS, *TEMPLATES]]
    for _ in range(150):
        words = rng.choice(TEMPLATES)[1].split()
        line = " ".join(w for w in words if rng.random() < 0.8) + " other" * rng.randrange(3)
        own = vector(line)
        cosines = [(sum(x * v.get(w, 0) for w, x in own.items()) / (norm(own) * norm(v) or 1), name) for name, v in notices]
        best = max(c for c, _ in cosines)
        name, cosine = matcher.best(line)
        assert (name in {n for c, n in cosines if c > best - 1e-9} and abs(cosine - best) < 1e-9) if best >= LEAST_COSINE else name is None


def test_very_long_file():
    matcher = NoticeMatcher(1000, {})
    assert matcher.best("some code here\n" * 200_000 + "Released under the MIT License.")[0] == "MIT"
