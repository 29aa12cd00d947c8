"""The filter audit against filters applied one by one, in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from jamlens.llm.filter_audit import audit_documents

DOCS, LABELS = "doc_id bigint, text string, lang string, fails string", "doc_id bigint, quality int, toxic int"


def failed(docs):
    out = {}
    for d, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[d] = {
            letter for letter, fails in zip("ABCDE", (
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                re.search(r"[#$%&*|]", text), any(e < d and (t or "") == text for e, t, _ in docs),
            )) if fails
        }
    return out


def brute_force(docs, labels):
    fails, rows, shapley = failed(docs), {}, Counter()
    for part in {lang or "" for _, _, lang in docs}:
        own = [d for d, _, lang in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in fails[d]]
                there, left = left, [d for d in left if f not in fails[d]]
                shapley[part, f] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in fails[d] for d in own if d not in there), sum(fails[d] == {f} for d in own),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone),
                )
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def test_equals_filters_applied_in_every_order(spark):
    rng = random.Random(8)
    words = ["one", "Two", "été", "four", "#5", "six", "SEVEN", "a|b"] + [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(words[rng.randrange(9):][: rng.choice([5, 400])], k=rng.choice([3, 210, 400]))), rng.choice(["en", "fr", "", None])) for i in range(60)]
    docs += [(100 + i, t, rng.choice(["en", "de"])) for i, t, _ in docs[::3]] + [(200, None, "en"), (201, "", "en"), (202, " \n", "xx"), (203, "word " * 100_000, "xx")]
    labels = {d: (rng.randrange(2), rng.randrange(2)) for d, _, _ in docs[::2]}
    got = audit_documents(
        spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(4),
        spark.createDataFrame([(d, *v) for d, v in labels.items()] * 2 + [(None, 1, 1), (999, None, None)], LABELS),
    )
    assert sorted(map(tuple, got.collect())) == brute_force(docs, labels)


def test_empty_table(spark):
    assert audit_documents(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
