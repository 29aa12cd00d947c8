"""Decontamination against a search for every window in every document."""

from __future__ import annotations

import random
import re

from jamlens.llm import decontamination as D


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        own = words(text)
        hit, found = set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(10, len(w))
            for k in range(len(w) - size + 1 if w else 0):
                for i in range(len(own) - size + 1):
                    if own[i : i + size] == w[k : k + size]:
                        hit |= set(range(i, i + size))
                        found.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(str(f) for f in found if f is not None)))
    return sorted(out)


def made_up_case(seed):
    """Made-up items and documents over few words, so that matches abound."""
    rng = random.Random(seed)
    text = lambda n, v: " ".join(rng.choice("aA b. c é É-d 1 e".split()) if v else f"w{rng.randrange(400)}" for _ in range(n))
    items = [(i, text(rng.randrange(0, 40), i % 3 == 0)) for i in range(20)] + [(3, "b c"), (None, text(12, False)), (77, None), (78, " . ")]
    items += [(100 + i, items[i][1]) for i in range(3)]
    docs = [(0, None), (1, ""), (2, "B, c b")]
    for i in range(40):
        parts = [text(rng.randrange(30), i % 4 == 0)]
        for _ in range(3):
            w = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(w) + 1)
            parts += [" ".join(w[a : a + rng.randrange(25)]).upper().replace("É", "É"), text(rng.randrange(6), False)]
        docs.append((10 + i, " ".join(parts)))
    return docs, items


def test_hits_equal_those_of_a_plain_search(spark, monkeypatch):
    for seed, portion in ((1, 10**6), (2, 15), (3, 60)):
        monkeypatch.setattr(D, "AUTOMATON_WORDS", portion)
        docs, items = made_up_case(seed)
        benchmark = D.load_benchmark(spark.createDataFrame(items, "item_id bigint, text string").coalesce(1))
        assert (len(benchmark.portions) > 1) == (portion < 10**6)
        table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, items int")
        got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in D.find_contamination(table, benchmark).collect())
        assert got == brute_force(docs, items)


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"A b c d e f g h i j k l m: {item.upper()}! The end.", "x"), (2, item, "x"), (3, "Clean, one two three.", "x"), (4, None, None)],
        "doc_id bigint, text string, items string",
    )
    benchmark = D.load_benchmark(spark.createDataFrame([(5, item)], "item_id bigint, text string"))
    got = sorted(map(tuple, D.decontaminate(docs, benchmark).collect()))
    assert got == [(1, "A b c d e f g h i j k l m: ! The end.", "x"), (3, "Clean, one two three.", "x"), (4, None, None)]
    nothing = D.load_benchmark(spark.createDataFrame([], "item_id bigint, text string"))
    assert D.decontaminate(docs, nothing).count() == 4
